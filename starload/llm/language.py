"""Word-level language identification with support for code-switched text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.batches import expand_counts, find_run_bounds, chunk_by_text_size
from starload.llm.corpus import text_or_empty
from starload.llm.crf import CrfModel, CrfTrainer, SparseFeatures
from starload.llm.words import LETTERS, Words, mix_hash
from starload.operators.relational import literal_table, alias_columns

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_FEATURE_BITS = 18
_LEXICON_BITS = 18
_EDGE_BITS = 20
_AFFIXES, _GRAM = (1, 2, 3, 4), 3
_LEXICON_SIZE = 1000
# Approximate number of word-language scores per inference batch. Texts are never split.
_SCORE_BATCH_SIZE = 1 << 20
_SEGMENT_WORDS = 20
_TRAINING_CHAIN = 32
_BATCH_WORDS = 4096
_EPOCHS = 2

_RESULT_SCHEMA = (
    "lang_pred string, score double, segments array<struct<lang:string,start:int,end:int>>, "
    "familiarity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A linear-chain CRF over ``languages``. ``lexicon`` maps a word hash to a signature of the
    languages in which that word is among the most frequent. ``edges`` flags the hashes of the
    word-initial and word-final n-grams seen in training."""

    languages: list[str]
    lexicon: np.ndarray
    chain: CrfModel
    edges: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    sample_texts: int = 4000,
    excerpt_chars: int = 500,
    max_languages: int = 512,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of about ``sample_texts`` rows, capped at twice that.

    The sample is stratified equally across all languages, with at least one text each. Each text
    contributes one excerpt of at most ``excerpt_chars`` from a random offset. Labels are per
    document, so code-switched sequences are synthesized by splicing short runs of words from
    different excerpts. Rows with a null language or no letters are ignored; if no rows remain, the
    model has no languages.

    Each language takes 1 MB per copy of the model, and twice that during training. Raises
    ``ValueError`` if the number of languages exceeds ``max_languages`` or ``sample_texts``.
    """
    sample = _sample_excerpts(
        labelled, sample_texts, excerpt_chars, max_languages, seed
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    words = _tokenize_lowercase(sample["text"].combine_chunks())
    text_labels = pc.index_in(
        sample["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    labels = np.repeat(text_labels, words.counts)
    hashes = words.hashes()

    lexicon = np.zeros(1 << _LEXICON_BITS, np.uint32)
    word_slots = _hash_to_slots(hashes, _LEXICON_BITS)
    for label in range(len(languages)):
        slots, counts = np.unique(word_slots[labels == label], return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
        lexicon[slots[top_indices[counts[top_indices] > 2]]] ^= mix_hash(
            np.array([label])
        ).astype(np.uint32)

    trainer = CrfTrainer(len(languages), 1 << _FEATURE_BITS)
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        segment_ids = np.cumsum(rng.random(len(labels)) < 1 / _SEGMENT_WORDS)
        shuffled_indices = np.argsort(
            rng.random(len(labels) + 1)[segment_ids], kind="stable"
        )
        for start in range(0, len(shuffled_indices), _BATCH_WORDS):
            batch_indices = shuffled_indices[start : start + _BATCH_WORDS]
            lengths = np.bincount(np.arange(len(batch_indices)) // _TRAINING_CHAIN)
            trainer.step(
                _extract_features(words, hashes, batch_indices, lexicon),
                labels[batch_indices],
                lengths,
            )
    edges = np.zeros(1 << _EDGE_BITS, bool)
    edges[_edge_ngram_slots(words)] = True
    return LanguageModel(languages, lexicon, trainer.model, edges)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``segments`` and ``familiarity`` from each row's full ``text``.

    Each text is one sequence regardless of length, and forward-backward computes per-word language
    probabilities. The predicted language has the largest expected fraction of the words, with ties
    broken by name, and the score is that fraction.
    Segments are runs of words with the same most likely language, given as code point offsets. The
    score is relative to the trained languages only. Familiarity indicates whether any of them fits:
    it is the fraction of words whose initial and final n-grams were both seen in training.

    A text that is null or has no letters gets ``und`` with score 0 and no segments, as does every
    text if the model has no languages. Rows are processed independently, so null or duplicate ids
    have no effect, and empty input returns no rows. Existing columns with any of the four output
    names are overwritten.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    input_df = docs.drop(*result_schema.names)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            columns = [*chunk.columns, *_predict_languages(chunk["text"], model)]
            yield pa.record_batch(columns, [*chunk.column_names, *result_schema.names])

    input_df = input_df.withColumn("text", F.col("text").cast("string"))
    return input_df.mapInArrow(
        predict_batches, StructType([*input_df.schema, *result_schema])
    )


def _sample_excerpts(
    labelled: DataFrame,
    sample_size: int,
    excerpt_chars: int,
    max_languages: int,
    seed: int,
) -> pa.Table:
    df = labelled.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN))
    df = df.withColumn("hash", F.xxhash64(F.lit(seed), "text"))
    sample_key = F.pmod("hash", F.lit(2**40))
    counts = df.groupBy("lang").agg(
        *alias_columns(texts=F.count_distinct("hash"), first_lot=F.min(sample_key))
    )
    languages = counts.limit(max_languages + 1).collect()
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages; raise max_languages")
    if len(languages) > sample_size:
        raise ValueError(
            f"{len(languages)} languages need a text each; raise sample_texts"
        )

    # Estimate each text's rank by hash among the distinct texts of its language. The first text
    # gets exactly 0, which guarantees that every language is sampled.
    approx_rank = F.when(sample_key == F.col("first_lot"), 0.0).otherwise(
        sample_key / 2**40 * F.col("texts")
    )
    num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substr(
        "text", F.pmod(F.shiftright("hash", 40), num_offsets) + 1, F.lit(excerpt_chars)
    )
    return (
        df.join(
            F.broadcast(literal_table(df.sparkSession, languages, counts.schema)),
            "lang",
        )
        .filter(approx_rank * len(languages) < sample_size)
        .select(approx_rank.alias("place"), "lang", excerpt.alias("text"))
        .distinct()
        .orderBy("place", "lang", "text")
        .limit(2 * sample_size)
        .toArrow()
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTERS)


def _hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> 64 - bits).view(np.int64)


def _edge_ngram_slots(words: Words) -> np.ndarray:
    """Return the hash slots of each word's initial n-gram (row 0) and final n-gram (row 1)."""
    lengths = np.minimum(words.ends - words.starts, _GRAM)
    edge_starts = enumerate([words.starts, words.ends - lengths])
    return np.stack(
        [
            _hash_to_slots(mix_hash(words.packed(starts, lengths), side), _EDGE_BITS)
            for side, starts in edge_starts
        ]
    )


def _extract_features(
    words: Words, hashes: np.ndarray, word_indices: np.ndarray, lexicon: np.ndarray
) -> SparseFeatures:
    """Build hashed word, lexicon, affix and byte n-gram features for the selected words."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    hashes = hashes[word_indices]
    lengths = ends - starts
    fixed_features = [hashes, lexicon[_hash_to_slots(hashes, _LEXICON_BITS)]]
    for size in _AFFIXES:
        affix_lengths = np.minimum(lengths, size)
        fixed_features += [
            words.packed(starts, affix_lengths),
            words.packed(ends - affix_lengths, affix_lengths),
        ]

    ngram_counts = np.maximum(lengths - _GRAM + 1, 0)
    bounds = np.append(0, np.cumsum(ngram_counts + len(fixed_features)))
    feature_hashes = np.empty(bounds[-1], np.uint64)
    for i, feature in enumerate(fixed_features):
        feature_hashes[bounds[:-1] + i] = mix_hash(feature, i + 1)
    rows, offsets = expand_counts(ngram_counts)
    feature_hashes[bounds[rows] + len(fixed_features) + offsets] = mix_hash(
        words.packed(starts[rows] + offsets, _GRAM)
    )
    return SparseFeatures(_hash_to_slots(feature_hashes, _FEATURE_BITS), bounds)


def _label_words(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's most likely language and each text's expected word count per language."""
    hashes, (text_indices, _), sequence_bounds = (
        words.hashes(),
        expand_counts(words.counts),
        np.unique(words.bounds),
    )
    labels = np.zeros(len(text_indices), np.int32)
    expected_counts = np.zeros((len(model.languages), len(words.counts)))
    for start, end in pairwise(
        find_run_bounds(
            sequence_bounds[:-1] * len(expected_counts) // _SCORE_BATCH_SIZE
        )
    ):
        batch_slice = slice(sequence_bounds[start], sequence_bounds[end])
        # Repeated words have identical scores, so score each distinct word only once.
        vocab_ids = pc.dictionary_encode(hashes[batch_slice]).indices.to_numpy()
        distinct_indices = np.empty(vocab_ids.max() + 1, np.int64)
        distinct_indices[vocab_ids] = np.arange(batch_slice.start, batch_slice.stop)
        scores = model.chain.scores(
            _extract_features(words, hashes, distinct_indices, model.lexicon)
        )
        probabilities = model.chain.probabilities(
            scores, np.diff(sequence_bounds[start : end + 1]), vocab_ids
        )
        labels[batch_slice] = probabilities.argmax(axis=1)
        for totals, language_probs in zip(expected_counts, probabilities.T):
            totals += np.bincount(
                text_indices[batch_slice], language_probs, len(totals)
            )
    return labels, expected_counts


def _predict_languages(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, LETTER_PATTERN), bool(model.languages)
    )
    words = _tokenize_lowercase(pc.if_else(is_classifiable, texts, ""))
    labels, expected_counts = _label_words(words, model)
    label_names = pa.array([UNDETERMINED, *model.languages])
    fractions = np.vstack(
        [np.zeros(len(texts)), expected_counts / np.maximum(words.counts, 1)]
    )

    rows, _ = expand_counts(words.counts)
    familiar_counts = np.bincount(
        rows, model.edges[_edge_ngram_slots(words)].all(axis=0), len(texts)
    )
    bounds = find_run_bounds(rows, labels)
    first_words, last_words, rows = bounds[:-1], bounds[1:] - 1, rows[bounds[:-1]]
    continuation_bytes = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    text_starts, starts, ends = (
        (offsets - np.searchsorted(continuation_bytes, offsets)).astype(np.int32)
        for offsets in (
            words.offsets[rows],
            words.starts[first_words],
            words.ends[last_words],
        )
    )
    segments = pa.StructArray.from_arrays(
        [
            label_names.take(labels[first_words] + 1),
            starts - text_starts,
            ends - text_starts,
        ],
        ["lang", "start", "end"],
    )
    segment_offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return [
        label_names.take(fractions.argmax(axis=0)),
        pa.array(fractions.max(axis=0).round(9)),
        pa.ListArray.from_arrays(segment_offsets, segments),
        pa.array(familiar_counts / np.maximum(words.counts, 1)),
    ]
