"""Tokenize and hash an Arrow text column, operating directly on its UTF-8 bytes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextread.functions.matrices import positions_in_runs

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 19

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored in order as byte ranges of ``data``.

    ``data`` holds the concatenated texts. Text i spans bytes ``first_byte[i]:first_byte[i + 1]``
    and words ``first_word[i]:first_word[i + 1]``.
    """

    data: np.ndarray
    first_byte: np.ndarray
    first_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first_word)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first_word) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first_word[1:], self.counts()) - np.arange(
            len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = np.r_[np.c_[self.starts, self.ends].ravel(), len(self.data)].astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)[::2]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Join the words with a space after each; return the bytes and their n + 1 offsets."""
        sizes = self.ends - self.starts + 1
        offsets = np.r_[0, np.cumsum(sizes)]
        source_indices = np.repeat(self.starts - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        joined = self.data.take(source_indices, mode="clip")
        joined[offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), offsets

    def characters(
        self, text_index: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[dict[str, int]]:
        """Convert word ranges to code point spans, both relative to the start of one text."""
        byte_offset = self.first_byte[text_index]
        word_offset = self.first_word[text_index]
        is_continuation = (
            self.data[byte_offset : self.first_byte[text_index + 1]] & 0xC0 == 0x80
        )
        byte_spans = (
            np.c_[self.starts[word_offset + starts], self.ends[word_offset + ends - 1]]
            - byte_offset
        )
        char_spans = byte_spans - np.searchsorted(
            np.flatnonzero(is_continuation), byte_spans
        )
        return [{"start": start, "end": end} for start, end in char_spans.tolist()]


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of roughly ``max_bytes`` each. Texts are never split."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return one or more consecutive slices whose ``sizes`` each sum to roughly ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, treating nulls as empty; return the bytes and their n + 1 offsets."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split texts on ``separators``, lowercasing A-Z if ``lower``. Nulls yield no words."""
    data, first_byte = concat_text_bytes(texts)
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(b"\0" + data.translate(is_word_byte) + b"\0", bool)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[first_byte] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    normalized = np.frombuffer(data.lower() if lower else data, np.uint8)
    return TokenizedTexts(
        normalized, first_byte, np.searchsorted(starts, first_byte), starts, ends
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in 8-byte blocks. Empty ranges hash to 0."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, block_counts) + 8 * positions_in_runs(block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - offsets).astype(np.uint64)
    blocks = uint64_view[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    salted = splitmix64_mix(blocks + remaining_bytes * np.uint64(_ODD_MULTIPLIER))
    return np.diff(
        np.cumulative_sum(salted, include_initial=True)[
            np.r_[0, np.cumsum(block_counts)]
        ]
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, ignoring text boundaries."""
    if size == 1:
        return hashes
    half_hashes = window_hashes(hashes, size // 2)
    combined = half_hashes * np.uint64(_ODD_MULTIPLIER) + np.roll(
        half_hashes, -(size // 2)
    )
    if size % 2:
        combined = combined * np.uint64(_ODD_MULTIPLIER) + np.roll(hashes, 1 - size)
    return splitmix64_mix(combined)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]
