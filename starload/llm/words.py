"""Split batches of texts into words and hash them, working directly on Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starload.llm.batches import expand_counts

# Lookup tables marking which bytes count as word characters.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        int(_GOLDEN) * (seed + 1) % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine hash arrays element-wise into one. The result depends on argument order."""
    multiplier = mix_hash(np.array([seed]))[0] | np.uint64(1)
    combined = first.astype(np.uint64)
    for other in others:
        combined *= multiplier
        combined += other.astype(np.uint64, copy=False)
    return mix_hash(combined, seed)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        *(hashes[offset : offset + num_windows] for offset in range(width)), seed=seed
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(byte_buffer or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one sequence.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and contains words ``bounds[i]`` up to, but
    excluding, ``bounds[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_SPACE) -> "Words":
        """Split the texts into runs of the alphabet's bytes. A null text has no words."""
        data, offsets = to_utf8_buffer(texts)
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data + bytes(8), offsets, np.searchsorted(starts, offsets), starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), self.offsets[-1]
        )
        buffers = pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)[::2]

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix_hash(self.packed(self.starts, lengths))
        long_indices = np.flatnonzero(lengths > 8)
        word_indices, block_indices = expand_counts((lengths[long_indices] - 1) // 8)
        word_indices = long_indices[word_indices]
        byte_offsets = 8 * (block_indices + 1)
        tail_blocks = self.packed(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes, word_indices, combine_hashes(mix_hash(tail_blocks), byte_offsets)
        )
        return combine_hashes(hashes, lengths)
