"""Passage splitting and extraction of a fixed-length feature vector for each passage."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.batches import expand_counts
from starload.llm.words import Words, combine_hashes, window_hashes

# ASCII character classes. Two more classes cover the remaining ASCII and all non-ASCII bytes.
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n\v\f\r",
    ".",
    ",;:",
    "!?",
    "\"'-()",
    "[]{}<>",
    "|/\\=_",
)
_NUM_CLASSES = len(_CHARACTER_CLASSES) + 2
_LONGEST_WORD = 16
_WORD_BUCKETS = 256
_PHRASE_WORDS = 4

# Character class bigrams, word lengths, hashed words, word and n-gram repetition, and word count.
NUM_FEATURES = _NUM_CLASSES**2 + _LONGEST_WORD + _WORD_BUCKETS + 2 + 2 + 1


def _build_class_table() -> np.ndarray:
    table = np.repeat(np.array([_NUM_CLASSES - 2, _NUM_CLASSES - 1], np.uint8), 128)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table


_BYTE_TO_CLASS = _build_class_table()


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts, flattened into one sequence that covers every byte.

    Text ``i`` has ``per_text[i]`` passages. Passage ``j`` spans the words from ``word_bounds[j]``
    up to ``word_bounds[j + 1]``, and ``byte_bounds`` gives its bytes in the same way. ``echoes``
    flags each word that ends an n-gram seen earlier in the same text.
    """

    words: Words
    hashes: np.ndarray
    echoes: np.ndarray
    per_text: np.ndarray
    word_bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_words: int) -> "Passages":
        """Split each text into evenly sized passages. A text with no words yields one passage."""
        words = Words.of(texts)
        per_text = np.maximum(-(-words.counts // max_words), 1)
        text_idx, passage_idx = expand_counts(per_text)
        word_starts = (
            words.bounds[text_idx]
            + passage_idx * words.counts[text_idx] // per_text[text_idx]
        )
        byte_starts = words.offsets[text_idx]
        byte_starts[passage_idx > 0] = words.starts[word_starts[passage_idx > 0]]

        hashes, (word_text_idx, word_positions) = words.hashes(), expand_counts(
            words.counts
        )
        ngram_ends = np.flatnonzero(word_positions >= _PHRASE_WORDS - 1)
        ngram_hashes = window_hashes(hashes, _PHRASE_WORDS)[
            ngram_ends - _PHRASE_WORDS + 1
        ]
        is_repeated_ngram = np.zeros(len(hashes), bool)
        is_repeated_ngram[ngram_ends] = _mark_duplicates(
            combine_hashes(ngram_hashes, word_text_idx[ngram_ends])
        )
        bounds = np.append(word_starts, len(hashes)), np.append(
            byte_starts, words.offsets[-1]
        )
        return cls(words, hashes, is_repeated_ngram, per_text, *bounds)

    def __len__(self) -> int:
        return len(self.word_bounds) - 1

    def features(self, start: int, end: int) -> np.ndarray:
        """Return a row of :data:`NUM_FEATURES` values for each passage in ``[start, end)``."""
        bounds_slice = slice(start, end + 1)
        word_bounds = self.word_bounds[bounds_slice]
        byte_bounds = self.byte_bounds[bounds_slice]
        word_slice = slice(word_bounds[0], word_bounds[-1])
        word_counts = np.diff(word_bounds)
        text_bytes = np.frombuffer(self.words.data, np.uint8)[
            byte_bounds[0] : byte_bounds[-1]
        ]
        classes = _BYTE_TO_CLASS[text_bytes]
        prev_classes = np.append(np.uint8(0), classes)
        prev_classes[byte_bounds - byte_bounds[0]] = _BYTE_TO_CLASS[ord(" ")]

        word_lengths = np.minimum(
            self.words.ends[word_slice] - self.words.starts[word_slice], _LONGEST_WORD
        )
        is_repeated_word = _mark_duplicates(
            combine_hashes(self.hashes[word_slice], expand_counts(word_counts)[0])
        )
        return np.column_stack(
            [
                _sqrt_frequencies(
                    prev_classes[:-1] * _NUM_CLASSES + classes,
                    _NUM_CLASSES**2,
                    np.diff(byte_bounds),
                ),
                _sqrt_frequencies(word_lengths - 1, _LONGEST_WORD, word_counts),
                _sqrt_frequencies(
                    (self.hashes[word_slice] % _WORD_BUCKETS).astype(int),
                    _WORD_BUCKETS,
                    word_counts,
                ),
                _sqrt_frequencies(is_repeated_word, 2, word_counts),
                _sqrt_frequencies(self.echoes[word_slice], 2, word_counts),
                2 / np.sqrt(word_counts + 1),
            ]
        )

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's start and end offsets within its text, in code points."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) >> 6 == 2
        )
        text_starts, bounds = (
            (offsets - np.searchsorted(continuation_bytes, offsets)).astype(np.int32)
            for offsets in (
                np.repeat(self.words.offsets[:-1], self.per_text),
                self.byte_bounds,
            )
        )
        return bounds[:-1] - text_starts, bounds[1:] - text_starts


def _mark_duplicates(values: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a value after its first.

    Dictionary codes are assigned in order of first appearance, so a value is new exactly when its
    code exceeds all earlier codes.
    """
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _sqrt_frequencies(
    categories: np.ndarray, num_categories: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the square root of each category's relative frequency per consecutive group.

    The row of each non-empty group has unit L2 norm.
    """
    flat_idx = (
        np.repeat(np.arange(len(group_sizes)) * num_categories, group_sizes)
        + categories
    )
    counts = np.bincount(flat_idx, minlength=len(group_sizes) * num_categories).reshape(
        -1, num_categories
    )
    return np.sqrt(counts / np.maximum(group_sizes, 1)[:, None])
