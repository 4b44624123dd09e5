"""Queries that run each operator with production settings on a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import read_table, normalize_whitespace, table_path
from starload.llm.divergence import audit_sources
from starload.llm.exact_dedup import DedupStream
from starload.llm.html_extraction import extract_main_text
from starload.llm.infilling import fill_in_middle, restore_text
from starload.llm.jaccard import cluster_by_jaccard
from starload.llm.language import fit_language_model, identify_languages
from starload.llm.mixing import mix_sources
from starload.llm.neighbours import search_by_dimension
from starload.llm.packing import pack_sequences
from starload.llm.pii import find_pii, fit_pii_model
from starload.llm.pii_candidates import STRICT_PATTERNS
from starload.llm.pii_examples import generate_synthetic_examples
from starload.llm.quality import fit_quality_model, score_quality
from starload.llm.secret_scan import RULES, find_secrets
from starload.llm.substring_dedup import remove_duplicate_substrings

# Mixing weights, assigned to sources in name order and cycled as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def length_bucket_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sequence in ``documents`` a length bucket, a batch and a slot in that batch."""
    return pack_sequences(read_table(spark, folder))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, folder), width=3, threshold=0.9, count_links=False
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with the same text, and that text's digest."""
    groups = DedupStream(spark, table_path(folder, "documents")).catch_up().groups()
    return groups.withColumnRenamed("digest", "text_sha256")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each row of ``pages`` and add its length."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(*extracted.columns[:3], n_chars, *extracted.columns[3:])


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth id in ``embeddings``."""
    vectors = read_table(spark, folder, "embeddings")
    return search_by_dimension(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and digest of ``certain`` PII spans, plus all detected spans."""
    docs = read_table(spark, folder)
    detections = find_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["certain"]), [*STRICT_PATTERNS]
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and digest of rule-matched secrets, plus all detected spans."""
    kinds = [rule.kind for rule in RULES]
    rule_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        find_secrets(read_table(spark, folder)), rule_spans, kinds
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's size, its source's size and target, and the amount sampled, in words."""
    mix = mix_sources(read_table(spark, folder), SOURCE_WEIGHTS)
    join_condition = F.col("source").eqNullSafe(F.get("sources", 0))
    return mix.documents.join(F.broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; report word counts and a digest of the rest."""
    kept_sha256 = F.sha2(F.trim(normalize_whitespace(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_substrings(read_table(spark, folder)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = read_table(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` third."""
    docs = read_table(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's divergence from the others and ten most distinctive terms, by language."""
    return audit_sources(read_table(spark, folder))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fill-in-the-middle format, splits, and output and restored digests."""
    return fill_in_middle(read_table(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def _build_span_report(
    detections: DataFrame, rule_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
