"""Count and encode tokens with a pretrained byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from starload.functions.text import WHITESPACE
from starload.llm.batches import chunk_by_text_size
from starload.llm.words import Words

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex these vocabularies expect to be applied before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's merge takes quadratic time, so longer parts use a heap-based merge instead.
_LONG_PART_THRESHOLD = 4096
_CHUNK_BYTES = 1 << 22

# Packed UTF-8 bytes of non-ASCII whitespace, which a vocabulary may merge with a following space.
_MULTIBYTE_SPACES = [
    int.from_bytes(char.encode(), "little") for char in WHITESPACE if char > "\x7f"
]

# No piece has a space after a null character, so this separator never occurs inside a piece.
_SEPARATOR = "\0 \0"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. Its merge ranks are serialized with the job, so only the driver reads the file."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def padding_id(self) -> int:
        """The first id after the vocabulary's highest token id."""
        return max(self.ranks.values()) + 1

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the input rows with the ``text`` column replaced by token ``ids``.

        The ids match the vocabulary's reference encoding exactly, for words of any length. Tokens
        never cross the end of a word, so each distinct word is encoded only once per chunk.
        """
        encoding = None
        special_tokens = {_SEPARATOR: self.padding_id}
        for chunk in chunk_by_text_size(batches, size=_CHUNK_BYTES):
            encoding = encoding or tiktoken.Encoding(
                "words",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens=special_tokens,
            )
            pieces, bounds = _split_at_word_boundaries(chunk["text"])
            ids = np.hstack([*self._separated_ids(encoding, pieces.dictionary)]).astype(
                np.int32
            )
            ends = np.flatnonzero(ids == self.padding_id)
            offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
            encoded = pa.ListArray.from_arrays(offsets, np.delete(ids, ends)).take(
                pieces.indices
            )
            ids_per_text = pa.ListArray.from_arrays(
                encoded.offsets.take(bounds), encoded.values
            )
            yield chunk.append_column("ids", ids_per_text).drop_columns("text")

    def _separated_ids(
        self, encoding: tiktoken.Encoding, pieces: pa.Array
    ) -> Iterator[Sequence]:
        """Yield the token ids of the pieces in order, with the padding id after each piece."""
        strings = pieces.to_numpy(zero_copy_only=False)
        cursor = 0
        for long_index in (
            *np.flatnonzero(pc.utf8_length(pieces).to_numpy() > _LONG_PART_THRESHOLD),
            len(strings),
        ):
            joined = _SEPARATOR.join([*strings[cursor:long_index], ""])
            cursor = long_index + 1
            yield encoding.encode_to_numpy(joined, allowed_special="all")
            for piece in strings[long_index:cursor]:
                for part in regex.findall(SPLIT_PATTERN, piece):
                    is_long = len(part) > _LONG_PART_THRESHOLD
                    yield (
                        self._merged(part)
                        if is_long
                        else encoding.encode_ordinary(part)
                    )
                yield [self.padding_id]

    def _merged(self, part: str) -> list[int]:
        """Apply BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        data, heap = part.encode(), []
        # Doubly linked list indexed by a token's start byte: its end and the previous token's start.
        ends = [*range(1, len(data) + 1), 0]
        prev_starts = [*range(-1, len(data))]

        def push_pair(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]])
                and data[start:end] in self.ranks
            ):
                heappush(heap, (self.ranks[data[start:end]], start, end))

        for start in range(len(data)):
            push_pair(start)
        while heap:
            _, start, end = heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self.ranks[data[start:end]] for start, end in enumerate(ends) if end]


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts after each word, returning the pieces and each text's first piece index."""
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    multibyte_indices = np.flatnonzero(data[words.ends - 1] >= 0x80)
    char_sizes = np.where(data[words.ends[multibyte_indices] - 2] >> 6 == 2, 3, 2)
    is_space = np.isin(
        words.packed(words.ends[multibyte_indices] - char_sizes, char_sizes),
        _MULTIBYTE_SPACES,
    )
    split_offsets = np.sort(
        np.append(np.delete(words.ends, multibyte_indices[is_space]), words.offsets),
        kind="stable",
    )
    buffers = pa.py_buffer(split_offsets), pa.py_buffer(words.data)
    pieces = pa.LargeStringArray.from_buffers(len(split_offsets) - 1, *buffers)
    return pieces.dictionary_encode(), np.searchsorted(split_offsets, words.offsets)
