"""Exact term counts per language and source, aggregated from sparse document vectors.

A term is a run of ASCII letters and non-ASCII characters, with the ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.batches import (
    expand_counts,
    find_run_bounds,
    find_run_starts,
    chunk_by_text_size,
)
from starload.llm.words import LETTERS, Words
from starload.operators.relational import literal_table
from starload.scratch import materialize, new_scratch_path, temp_folder
from starload.session import run_in_parallel

# The largest vocabSize that CountVectorizer accepts, so no term is dropped by frequency rank.
_MAX_VOCAB_SIZE = 2**31 - 1
_MAX_CONCURRENT_FITS = 4
_CHUNK_BYTES = 1 << 23
_TERMS_PER_BLOCK = 256
# Terms sampled per full slice, which estimates the vocabulary size to within about 1%.
_SAMPLE_TERMS = 10_000

_COUNTS_SCHEMA = (
    "lang string, source string, term string, term_id long, count long, lang_count long"
)
_TERMS_SCHEMA = "slice long, source string, terms string, evidence string"
_SUMS_SCHEMA = "source string, block int, indices array<int>, values array<long>"


def term_counts(
    texts: DataFrame, min_documents: int, terms_per_slice: int
) -> DataFrame:
    """Return a materialized table of ``lang``, ``source``, ``term`` and a positive ``count``.

    ``texts`` must have non-null ``lang``, ``source`` and ``text`` columns. A language's vocabulary
    includes every term that occurs in at least ``min_documents`` of its rows. ``term_id`` identifies
    the (language, term) pair, and ``lang_count`` is the term's total across the language's sources.

    A fitted vocabulary is collected on the driver and broadcast to the executors. Each language's
    vocabulary size is therefore estimated first, and its terms are hash-partitioned into slices of
    at most about ``terms_per_slice``, each with its own vectorizer. The terms are written
    partitioned by slice, so each fit reads only its own partition.
    """
    spark = texts.sparkSession
    slice_counts = _estimate_slice_counts(texts, min_documents, terms_per_slice)
    slice_langs = [lang for lang, count in slice_counts.items() for _ in range(count)]
    if not slice_langs:
        return literal_table(spark, [], StructType.fromDDL(_COUNTS_SCHEMA))

    def split_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches, size=_CHUNK_BYTES):
            yield _split_terms_by_slice(chunk, slice_counts, min_documents)

    output_dir = new_scratch_path(spark, "term-counts")
    paths = [f"{output_dir}/{slice_id}" for slice_id in range(len(slice_langs))]
    with temp_folder(spark) as temp_dir:
        terms = materialize(
            texts.mapInArrow(split_terms, _TERMS_SCHEMA), temp_dir, partition_by="slice"
        )

        def write_slice_counts(worker_id: int) -> None:
            for slice_id in range(worker_id, len(slice_langs), _MAX_CONCURRENT_FITS):
                sums = _sum_count_vectors(
                    terms.filter(F.col("slice") == slice_id), min_documents
                )
                term_id = F.col("index").cast("long") * len(slice_langs) + slice_id
                key_columns = {"lang": F.lit(slice_langs[slice_id]), "term_id": term_id}
                sums.withColumns(key_columns).drop("index").write.parquet(
                    paths[slice_id]
                )

        run_in_parallel(
            spark,
            (
                partial(write_slice_counts, worker_id)
                for worker_id in range(_MAX_CONCURRENT_FITS)
            ),
        )
    return spark.read.schema(_COUNTS_SCHEMA).parquet(*paths)


def _extract_terms(chunk: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(chunk["text"]), LETTERS)


def _estimate_slice_counts(
    texts: DataFrame, min_documents: int, terms_per_slice: int
) -> dict[str, int]:
    """Estimate the number of slices per language from a hash-based sample of its vocabulary.

    The estimate only controls partitioning and does not affect the term counts.
    """
    stride = max(terms_per_slice // _SAMPLE_TERMS, 1)

    def sample_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            terms = _extract_terms(chunk)
            hashes = terms.hashes()
            positions = np.flatnonzero(hashes <= (2**64 - 1) // stride)
            rows = np.searchsorted(terms.bounds, positions, "right") - 1
            sample = {
                "lang": chunk["lang"].take(rows),
                "hash": hashes[positions].view(int),
                "row": rows,
            }
            grouped = pa.table(sample).group_by(["lang", "hash"], use_threads=False)
            yield from grouped.aggregate([("row", "count_distinct")]).to_batches()

    partial_freqs = texts.drop("source").mapInArrow(
        sample_doc_freqs, "lang string, hash long, documents long"
    )
    with_all_langs = partial_freqs.unionByName(
        texts.select("lang"), allowMissingColumns=True
    )
    doc_freqs = with_all_langs.groupBy("lang", "hash").agg(
        F.sum("documents").alias("documents")
    )
    sample_sizes = (
        doc_freqs.groupBy("lang")
        .agg(F.count_if(F.col("documents") >= min_documents))
        .collect()
    )
    return {
        lang: max(math.ceil(count * stride / terms_per_slice), 1)
        for lang, count in sorted(sample_sizes)
    }


def _split_terms_by_slice(
    chunk: pa.RecordBatch, slice_counts: dict[str, int], min_documents: int
) -> pa.RecordBatch:
    """Return one row per text and slice, with its ``terms`` and the subset to fit on (``evidence``).

    A term's first ``min_documents`` texts in a chunk are enough to meet the document frequency
    threshold. ``evidence`` therefore lists each term once and omits those that have already met it.
    """
    terms = _extract_terms(chunk)
    num_slices = np.array([*slice_counts.values()])
    lang_ids = pc.index_in(
        chunk["lang"], pa.array(slice_counts, pa.string())
    ).to_numpy()
    encoded, (doc_indices, _) = terms.strings().dictionary_encode(), expand_counts(
        terms.counts
    )
    codes = encoded.indices.to_numpy()
    vocab = encoded.dictionary
    slice_ids = (np.cumsum(num_slices) - num_slices)[lang_ids][doc_indices]
    if num_slices.max() > 1:
        slice_ids += (Words.of(vocab, LETTERS).hashes() >> 1).view(int)[
            codes
        ] % num_slices[lang_ids][doc_indices]
        order = np.argsort(slice_ids, kind="stable")
        codes = codes[order]
        doc_indices = doc_indices[order]
        slice_ids = slice_ids[order]
    bounds = find_run_bounds(doc_indices, slice_ids)
    run_starts, (rows, _) = bounds[:-1], expand_counts(np.diff(bounds))

    occurrences = np.sort((slice_ids * len(vocab) + codes) * len(bounds) + rows)
    term_keys, rows = np.divmod(occurrences[find_run_starts(occurrences)], len(bounds))
    fit_mask = expand_counts(np.diff(find_run_bounds(term_keys)))[1] < min_documents
    fit_keys = np.sort(rows[fit_mask] * len(vocab) + term_keys[fit_mask] % len(vocab))
    fit_bounds = np.searchsorted(fit_keys, np.arange(len(bounds)) * len(vocab))

    def join_terms(term_codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, vocab.take(term_codes)), " "
        )

    term_columns = join_terms(codes, bounds), join_terms(
        fit_keys % len(vocab), fit_bounds
    )
    columns = [
        slice_ids[run_starts],
        chunk["source"].take(doc_indices[run_starts]),
        *term_columns,
    ]
    return pa.record_batch(columns, ["slice", "source", "terms", "evidence"])


def _sum_count_vectors(documents: DataFrame, min_documents: int) -> DataFrame:
    """Sum the documents' count vectors per source and return one row per nonzero entry.

    Each task pre-aggregates its own vectors, and the partial sums are shuffled by source and block,
    which spreads a large source across tasks. The sums are sparse integers, whereas ``Summarizer``
    would shuffle a dense, vocabulary-sized vector of rounded doubles for every source and task.
    """
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_documents,
        vocabSize=_MAX_VOCAB_SIZE,
    )
    fit_df = documents.filter("evidence <> ''").select(
        F.split("evidence", " ").alias("terms")
    )
    model = vectorizer.fit(fit_df)
    vocab = pa.array(model.vocabulary, pa.string())
    vocab_table = pa.table(
        {"index": np.arange(len(vocab), dtype=np.int32), "term": vocab}
    )
    sum_vectors = partial(_sum_by_source, len(vocab))
    return (
        model.transform(documents.withColumn("terms", F.split("terms", " ")))
        .select("source", F.unwrap_udt("vector").alias("sparse"))
        .select("source", "sparse.indices", "sparse.values")
        .sortWithinPartitions("source")
        .mapInArrow(sum_vectors, _SUMS_SCHEMA)
        .repartition("source", "block")
        .sortWithinPartitions("source")
        .mapInArrow(sum_vectors, _SUMS_SCHEMA)
        .select(
            "source",
            F.inline(F.arrays_zip("indices", "values")).alias("index", "count"),
        )
        .withColumn("lang_count", F.sum("count").over(Window.partitionBy("index")))
        .join(F.broadcast(documents.sparkSession.createDataFrame(vocab_table)), "index")
    )


def _sum_by_source(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum sparse vectors per source and yield each sum in blocks. Input must be sorted by source."""

    def iter_source_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = find_run_bounds(
                batch["source"].dictionary_encode().indices.to_numpy()
            )
            yield from (batch[start:end] for start, end in pairwise(bounds))

    totals = np.zeros(size, np.int64)
    for source, source_batches in groupby(
        iter_source_runs(), lambda run: run["source"][0].as_py()
    ):
        nonzero_indices = []
        for source_batch in source_batches:
            indices, values = (
                source_batch[name].flatten().to_numpy()
                for name in ("indices", "values")
            )
            nonzero_indices.append(indices[totals[indices] == 0])
            np.add.at(totals, indices, values.astype(np.int64))
        indices = np.sort(np.concatenate(nonzero_indices))
        indices = indices[find_run_starts(indices)]
        bounds = find_run_bounds(blocks := indices // _TERMS_PER_BLOCK).astype(np.int32)
        entries = (
            pa.ListArray.from_arrays(bounds, array)
            for array in (indices, totals[indices])
        )
        columns = [pa.repeat(source, len(bounds) - 1), blocks[bounds[:-1]], *entries]
        yield pa.record_batch(columns, ["source", "block", "indices", "values"])
        totals[indices] = 0
