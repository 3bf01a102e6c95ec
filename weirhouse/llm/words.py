"""Tokenize batches of texts into flat, dictionary-encoded arrays so each distinct word is processed only once."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points, the same unit as ``starts``."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def folded_hashes(self) -> np.ndarray:
        """Return the hash of each lowercased word."""
        return hash_strings(pc.utf8_lower(self.vocabulary))[self.codes]


def not_space(char: str) -> int:
    """Return whether the character is anything other than ASCII whitespace."""
    return char not in " \t\n\v\f\r"


def is_letter_or_mark(char: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark, such as an accent or vowel sign."""
    return unicodedata.category(char)[0] in "LM"


def split_words(
    texts: pa.Array, classify_char: Callable[[str], int] = not_space
) -> Words:
    """Tokenize texts into maximal runs of the same character class. Class 0 marks delimiters."""
    data, offsets = to_bytes_and_offsets(texts)
    classes = _classify_bytes(data, classify_char)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[run_offsets[:-1]] > 0)
    encoded = (
        to_binary_array(data, run_offsets)
        .view(pa.large_string())
        .take(word_runs)
        .dictionary_encode()
    )

    byte_starts = run_offsets[word_runs]
    bounds = np.searchsorted(byte_starts, offsets)
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts = offsets[:-1] - np.searchsorted(continuations, offsets[:-1])
    starts = (
        byte_starts
        - np.searchsorted(continuations, byte_starts)
        - np.repeat(text_starts, np.diff(bounds))
    )
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        classes[byte_starts],
        starts,
        bounds,
    )


def _classify_bytes(
    data: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    ascii_classes = bytes(classify_char(chr(byte)) for byte in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        points = code_points(data[non_ascii])
        class_lookup = np.zeros(points.max() + 1, np.uint8)
        unique_points = np.flatnonzero(np.bincount(points))
        class_lookup[unique_points] = [
            classify_char(chr(point)) for point in unique_points
        ]
        classes[non_ascii] = class_lookup[points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
    return classes


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return splitmix64(
        np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
        + np.uint64(seed)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing step, which decorrelates similar 64-bit values."""
    values = values + _ODD_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each complete sliding window ``hashes[i:i + window_size]``."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for step in range(1, window_size):
        windows *= _ODD_MULTIPLIER
        windows += hashes[step : step + num_windows]
    return splitmix64(windows)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])
