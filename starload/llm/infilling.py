"""Build fill-in-the-middle (FIM) training examples by moving a text's middle span to the end."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.batches import expand_counts, chunk_by_text_size
from starload.llm.corpus import text_or_empty
from starload.llm.fenwick import FenwickForest
from starload.llm.words import NOT_SPACE, to_utf8_buffer

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_RESULT_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)
_IS_SPACE = ~np.frombuffer(NOT_SPACE, bool)

# Per unit type, a predicate for whether a byte starts a unit, given the previous byte. Words include
# trailing whitespace and lines include their line feed. A text's first byte always starts a unit.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda prev_byte, byte: byte >> 6 != 2,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle spans."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def can_overlap(self) -> bool:
        """Return whether a sentinel could be formed accidentally at a span boundary."""
        return any(
            sentinel in other for sentinel, other in permutations(self, 2)
        ) or any(
            other.startswith(sentinel[start:])
            for sentinel, other in product(self, repeat=2)
            for start in range(1, len(sentinel))
        )


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = "code_point",
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    seed: int = 1,
    block_bytes: int = 128,
) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``n`` is the length of ``text`` in units: code points, words or lines. The SHA-256 of the seed
    and ``doc_id`` selects the form and two of the ``n + 1`` boundaries, so the result is
    deterministic. About ``percent`` percent of the texts are reordered as prefix, suffix, middle
    (``psm``) or, for ``suffix_first_percent`` percent of those, as suffix, prefix, middle (``spm``).
    Equal boundaries produce an empty middle. Both lengths are in code points, and
    :func:`restore_text` recovers the original text.

    The remaining rows are ``plain``: the output is the unchanged text and both lengths are null.
    Texts that contain a sentinel are always ``plain``, as are empty or null texts, whose output is
    empty. Very long texts are split like any other and need a few times their size in memory.
    There is no shuffle, and each input row produces one output row. Duplicate ids get the same
    random values, a null id is hashed as an empty string, and empty input returns no rows.
    Existing columns with any of the five output names are overwritten.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    if sentinels.can_overlap():
        raise ValueError("sentinels must not overlap, or a text could not be restored")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    input_df = docs.drop(*result_schema.names).withColumn(
        "text", F.col("text").cast("string")
    )
    input_columns = input_df.columns

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    random_values = [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    text = text_or_empty()
    is_ineligible = F.greatest(
        text == "", *(text.contains(sentinel) for sentinel in sentinels)
    )
    form = (
        F.when(is_ineligible | (random_values[2] % 100 >= percent), PLAIN)
        .when(random_values[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            index = BlockIndex.of(chunk["text"], unit, block_bytes)
            columns = _build_examples(index, sentinels, *chunk["form"].flatten())
            yield pa.record_batch(
                [*chunk.columns[:-1], *columns], [*input_columns, *result_schema.names]
            )

    with_form_df = input_df.withColumn("form", F.struct(form, *random_values[:2]))
    return with_form_df.mapInArrow(
        transform_batches, StructType([*input_df.schema, *result_schema])
    )


def restore_text(
    output: str = "output", form: str = "form", marks: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from an output of :func:`fill_in_middle`."""

    def extract_span(sentinel: str, end_sentinel: str | None = None) -> Column:
        remainder = F.substring_index(output, sentinel, -1)
        return (
            remainder
            if end_sentinel is None
            else F.substring_index(remainder, end_sentinel, 1)
        )

    def reassemble(after_prefix: str, after_suffix: str) -> Column:
        prefix = extract_span(marks.prefix, after_prefix)
        suffix = extract_span(marks.suffix, after_suffix)
        return F.concat(prefix, extract_span(marks.middle), suffix)

    return (
        F.when(F.col(form) == PREFIX_FIRST, reassemble(marks.suffix, marks.middle))
        .when(F.col(form) == SUFFIX_FIRST, reassemble(marks.middle, marks.prefix))
        .otherwise(F.col(output))
    )


@dataclass(frozen=True)
class BlockIndex:
    """Texts split into fixed-size byte blocks, with Fenwick trees of unit and code point counts.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. The two rows of ``begins`` flag the bytes
    that start a unit and a code point, respectively. Either may cross a block boundary.
    """

    data: bytes
    offsets: np.ndarray
    begins: np.ndarray
    block_bytes: int
    trees: FenwickForest

    @classmethod
    def of(cls, texts: pa.Array, unit: str, block_bytes: int) -> "BlockIndex":
        data, offsets = to_utf8_buffer(texts)
        byte_values = np.frombuffer(data, np.uint8)
        prev_bytes = np.roll(byte_values, 1)
        start_flags = np.stack(
            [UNITS[kind](prev_bytes, byte_values) for kind in (unit, "code_point")]
        )
        start_flags[:, offsets[offsets < len(data)]] = True
        blocks_per_text = -(-np.diff(offsets) // block_bytes)
        text_indices, block_indices = expand_counts(blocks_per_text)
        counts = np.add.reduceat(
            start_flags,
            offsets[text_indices] + block_indices * block_bytes,
            1,
            np.int32,
        )
        return cls(
            data,
            offsets,
            start_flags,
            block_bytes,
            FenwickForest.of(counts.T, blocks_per_text),
        )

    def boundaries(self, unit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point offsets where each text's first ``unit_counts`` units end.

        Byte offsets index into ``data``, while code point offsets are relative to each text. The
        tree descent finds the block where the next unit starts, so only that block is scanned.
        """
        blocks, prefix_sums = self.trees.descend(unit_counts)
        byte_offsets = self.offsets[1:].copy()
        char_offsets = prefix_sums[:, 1]
        in_bounds = np.flatnonzero(blocks < self.trees.sizes)
        starts = self.offsets[in_bounds] + blocks[in_bounds] * self.block_bytes
        block_size = self.block_bytes
        unit_flags, char_flags = self.begins.take(
            starts[:, None] + np.arange(block_size), 1, mode="clip"
        )
        before_boundary = (
            unit_flags.cumsum(axis=1)
            <= (unit_counts - prefix_sums[:, 0])[in_bounds, None]
        )
        byte_offsets[in_bounds] = starts + before_boundary.sum(axis=1)
        char_offsets[in_bounds] += (char_flags & before_boundary).sum(axis=1)
        return byte_offsets, char_offsets


def _build_examples(
    index: BlockIndex, sentinels: Sentinels, forms: pa.Array, *random_values: pa.Array
) -> list[pa.Array]:
    unit_counts = index.trees.totals()[:, 0]
    split_points = np.sort(
        [values.to_numpy() % (unit_counts + 1) for values in random_values], axis=0
    )
    (middle_start, prefix_chars), (middle_end, middle_end_chars) = map(
        index.boundaries, split_points
    )

    def slice_strings(offsets: np.ndarray) -> pa.Array:
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(index.data)
        return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)

    spans = slice_strings(
        np.append(0, np.column_stack([middle_start, middle_end, index.offsets[1:]]))
    )
    prefix, middle, suffix = (
        pc.binary_join_element_wise(sentinel, spans[i::3], "")
        for i, sentinel in enumerate(
            [sentinels.prefix, sentinels.middle, sentinels.suffix]
        )
    )
    is_suffix_first = pc.equal(forms, SUFFIX_FIRST)
    context_spans = pc.if_else(is_suffix_first, suffix, prefix), pc.if_else(
        is_suffix_first, prefix, suffix
    )
    fim_texts = pc.binary_join_element_wise(*context_spans, middle, "")
    is_plain = pc.equal(forms, PLAIN).to_numpy(zero_copy_only=False)
    return [
        pa.array(unit_counts),
        forms,
        pa.array(prefix_chars, mask=is_plain),
        pa.array(middle_end_chars - prefix_chars, mask=is_plain),
        pc.if_else(is_plain, slice_strings(index.offsets), fim_texts),
    ]
