"""PII detection and redaction, using boosted trees to classify regex-generated candidate spans."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.batches import chunk_by_text_size
from starload.llm.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    sigmoid,
    find_threshold_for_precision,
)
from starload.llm.corpus import text_or_empty
from starload.llm.pii_candidates import (
    PII_KINDS,
    LOOSE_PATTERNS,
    Span,
    find_strict_spans,
    features,
    find_loose_spans,
)

_SPAN_TYPE = "struct<kind:string,start:int,end:int,certain:boolean,probability:double>"
_RESULT_SCHEMA = f"doc_id long, spans array<{_SPAN_TYPE}>, redacted string"
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their Platt scaling coefficients, and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def accepted(
        self, text: str, candidates: list[Span]
    ) -> Iterator[tuple[Span, float]]:
        """Yield ``(span, probability)`` for each candidate that meets its kind's threshold."""
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
            margins = self.trees.margins(
                np.array([features(text, span) for span in batch])
            )
            for span, probability in zip(
                batch, sigmoid(np.polyval(self.calibration, margins))
            ):
                if probability >= self.thresholds[span.kind]:
                    yield span, float(probability)


def fit_pii_model(
    labelled_df: DataFrame, *, sample_candidates: int = 50_000, precision: float = 0.97
) -> PiiModel:
    """Train on at most ``sample_candidates`` candidates from rows of ``text`` and true ``spans``.

    A candidate is positive if a ground-truth span has the same ``kind``, ``start`` and ``end``. A
    quarter of the texts is held out to calibrate the probabilities and set each kind's threshold
    for the target ``precision``. A kind that cannot reach that precision on the holdout set is
    detected by strict patterns only. If no labelled data is available, use
    :func:`starload.llm.pii_examples.generate_synthetic_examples`.
    """

    def featurize_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            rows = []
            for text_hash, text, spans in zip(*chunk.to_pydict().values()):
                true_spans = {
                    (span["kind"], span["start"], span["end"])
                    for span in spans or ()
                    if span
                }
                rows += [
                    (text_hash, features(text, span), span in true_spans)
                    for span in find_loose_spans(text)
                ]
            if rows:
                text_hashes, feature_vectors, labels = zip(*rows)
                feature_vectors = list(np.array(feature_vectors, np.int32))
                yield pa.record_batch(
                    {"lot": text_hashes, "features": feature_vectors, "label": labels}
                )

    texts_df = labelled_df.select(
        F.xxhash64("text").alias("lot"), text_or_empty().alias("text"), "spans"
    )
    candidates_df = texts_df.mapInArrow(
        featurize_candidates, "lot long, features array<int>, label boolean"
    )
    sample = (
        candidates_df.orderBy(candidates_df.columns).limit(sample_candidates).toArrow()
    )
    if not len(sample):
        raise ValueError("the labelled texts hold no candidate to learn from")
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    )
    labels, is_holdout = sample["label"].to_numpy(), sample["lot"].to_numpy() % 4 == 0

    trees = BoostedTrees.fit(
        np.asfortranarray(feature_matrix[~is_holdout]), labels[~is_holdout]
    )
    feature_matrix, labels = feature_matrix[is_holdout], labels[is_holdout]
    margins = trees.margins(feature_matrix)
    calibration = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kind_mask], labels[kind_mask], precision
        )
        for kind, kind_mask in zip(PII_KINDS, feature_matrix.T.astype(bool))
    }
    return PiiModel(trees, calibration, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Scan the full text of each document and return ``doc_id``, PII ``spans`` and ``redacted``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``. Strict pattern matches are flagged ``certain`` and always kept. Model
    predictions are added in descending order of probability, skipping any that are fully covered
    by strict matches or overlap an already selected prediction. Spans are sorted by kind, then
    start, and redaction replaces each with a placeholder naming its kind.

    Each input row produces one output row, even if its id is null or duplicated. Null text is
    treated as empty and has no spans. Empty input returns no rows, and other columns are ignored.
    No shuffle is required.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def detect_and_redact(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefilters = [prefilter for _, prefilter, _ in LOOSE_PATTERNS]
        for chunk in chunk_by_text_size(batches):
            may_contain_pii = pc.match_substring_regex(
                chunk["text"], "|".join(["[0-9]", *prefilters])
            )
            texts = chunk["text"].filter(may_contain_pii)
            pattern_masks = zip(
                *(
                    pc.match_substring_regex(texts, prefilter).to_pylist()
                    for prefilter in prefilters
                )
            )
            spans, redacted = [[]] * len(chunk), []
            for row_idx, text, pattern_mask in zip(
                np.flatnonzero(may_contain_pii), texts.to_pylist(), pattern_masks
            ):
                spans[row_idx] = _select_spans(
                    text, model.accepted(text, find_loose_spans(text, pattern_mask))
                )
                redacted.append(_redact(text, spans[row_idx]))
            redacted = pc.replace_with_mask(
                chunk["text"], may_contain_pii, pa.array(redacted, texts.type)
            )
            yield pa.record_batch([chunk["doc_id"], spans, redacted], schema=schema)

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(detect_and_redact, _RESULT_SCHEMA)


def _select_spans(text: str, predictions: Iterator[tuple[Span, float]]) -> list[tuple]:
    strict_mask, predicted_mask = np.zeros((2, len(text)), bool)
    spans = []
    for span in find_strict_spans(text):
        strict_mask[span.start : span.end] = True
        spans.append((*span, True, 1.0))
    for span, probability in sorted(predictions, key=lambda prediction: -prediction[1]):
        span_slice = slice(span.start, span.end)
        if not (strict_mask[span_slice].all() or predicted_mask[span_slice].any()):
            predicted_mask[span_slice] = True
            spans.append((*span, False, probability))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
