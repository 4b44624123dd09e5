"""Pipeline from raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized to shared storage, so losing an executor does not recompute earlier stages.
Every stage processes texts without truncation, drops extra columns, and accepts empty input.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    read_table,
    text_or_empty,
)
from starload.llm.exact_dedup import find_exact_duplicates
from starload.llm.jaccard import cluster_by_jaccard
from starload.llm.language import LETTER_PATTERN, fit_language_model, identify_languages
from starload.llm.mixing import mix_sources
from starload.llm.packing import pack_sequences
from starload.llm.queries import SOURCE_WEIGHTS
from starload.scratch import materialize, materialize_with_count, temp_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to keep bilingual texts, regardless of the split between the two languages.
MIN_LANGUAGE_SHARE = 0.4
# Low enough to keep texts that consist mostly of names, addresses or code.
MIN_FAMILIARITY = 0.2


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, contain no letters, or match no language in the model.

    The model is trained on rows with a ``lang`` label. Without labels, any text with a letter is
    kept. Rows are evaluated independently, so null and duplicate ids pass through.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(text_or_empty().rlike(LETTER_PATTERN))
    is_match = (F.col("score") >= MIN_LANGUAGE_SHARE) & (
        F.col("familiarity") >= MIN_FAMILIARITY
    )
    return identify_languages(docs, model).filter(is_match).select(*DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null text is treated as empty. Rows with a null id are dropped, and one row is kept per id.
    """
    docs = _deduplicate_by_id(docs)
    return _replicate_documents(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    All null and blank texts are kept. Rows with a null id are dropped, and one row is kept per id.
    """
    docs = _deduplicate_by_id(docs)
    clusters = cluster_by_jaccard(docs, count_links=False)
    return _replicate_documents(
        docs, clusters, F.col("doc_id") == F.col("component_id")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies of each.

    Documents with no words are dropped, and a null source is treated as a separate source.
    Rows with a null id are dropped, and rows that share an id count once.
    """
    docs = _deduplicate_by_id(docs)
    return _replicate_documents(
        docs, mix_sources(docs, SOURCE_WEIGHTS).documents, F.col("copies")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of each document copy, with its batch and slot.

    See :func:`pack_sequences`.
    """
    return pack_sequences(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the batch plan.

    Empty input yields no rows at any stage. Each intermediate result is deleted as soon as the
    next one is written.
    """
    docs = read_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as previous_stack:
        for stage in upstream_stages:
            with ExitStack() as current_stack:
                folder = current_stack.enter_context(temp_folder(spark))
                docs = materialize(stage(spark, docs, sf_dir), folder)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize(final_stage(spark, docs, sf_dir))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Select the document columns, drop null ids and keep one row per id."""
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))


def _replicate_documents(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each document ``copies`` times, as evaluated on its row in ``decisions_df``.

    Only counts other than 1 are joined. When there are few, they are broadcast to avoid shuffling
    the texts.
    """
    counts_df = decisions_df.select("doc_id", copies.cast("int").alias("copies"))
    overrides_df = broadcast_if_small(
        *materialize_with_count(counts_df.filter("copies <> 1"))
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    return (
        docs.join(overrides_df, "doc_id", "left")
        .select("*", repeats)
        .select(*DOCUMENT_COLUMNS)
    )
