"""Cache the token ids of previously encoded text pieces in a hash table with vectorized, per-chunk lookups."""

import numpy as np
import pyarrow as pa

from weirhouse.llm.words import to_binary_array, splitmix64

# Key size in 64-bit words. A key holds the piece's bytes, zero padding, and the piece's length in the last byte.
_KEY_WORDS = 3
_KEY_BYTES = 8 * _KEY_WORDS
_KEY_MASKS = np.ascontiguousarray(
    (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8").T
)


class PieceCache:
    """Direct-mapped cache with sequential entry ids. Each slot points to the latest entry that hashed to it.

    Keys are compared in full, so there are no false positives. A piece that exceeds the key size is
    stored but always misses on lookup. With the default ``capacity`` the cache uses about 100 MB.
    """

    def __init__(self, capacity: int = 3 << 19):
        self._capacity = capacity
        self._table = np.zeros(2 << capacity.bit_length(), np.int32)
        self._keys = np.zeros((capacity, _KEY_WORDS), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._values = np.zeros(24 * capacity, np.uint8)
        # Entry 0 is reserved for the empty piece, which is never looked up.
        self._count = 1

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the entry id of each non-empty piece delimited by ``offsets``, or 0 on a miss.

        The cache is cleared first if it is nearly full.
        """
        if (
            max(
                self._count / self._capacity,
                self._offsets[self._count] / len(self._values),
            )
            > 0.9
        ):
            self._table[:], self._count = 0, 1
        keys = _build_cache_keys(data, offsets)
        entry_ids = self._table.take(self._slots(keys))
        for word, stored_word in zip(keys, self._keys.take(entry_ids, axis=0).T):
            entry_ids *= word == stored_word
        return entry_ids

    def add(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        values: np.ndarray,
        value_offsets: np.ndarray,
    ) -> np.ndarray:
        """Store a binary value for each piece and return the new entry ids."""
        first_id = self._count
        used_bytes = self._offsets[self._count]
        self._count += len(offsets) - 1
        entry_ids = np.arange(first_id, self._count)
        keys = _build_cache_keys(data, offsets)
        self._keys = _write_to_buffer(self._keys, first_id, np.stack(keys, axis=1))
        self._offsets = _write_to_buffer(
            self._offsets, first_id, used_bytes + value_offsets
        )
        self._values = _write_to_buffer(self._values, used_bytes, values)
        fits_in_key = np.diff(offsets) < _KEY_BYTES
        self._table[self._slots(keys)[fits_in_key]] = entry_ids[fits_in_key]
        return entry_ids

    def values(self, entry_ids: np.ndarray) -> pa.Array:
        """Return the values for ``entry_ids``, which must come from the latest ``find`` or a subsequent ``add``."""
        return to_binary_array(self._values, self._offsets[: self._count + 1]).take(
            entry_ids
        )

    def _slots(self, keys: list[np.ndarray]) -> np.ndarray:
        hashes = keys[0]
        for word in keys[1:]:
            hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + word
        return splitmix64(hashes).view(np.int64) & (len(self._table) - 1)


def _build_cache_keys(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = [
        word_view[8 * i :][offsets[:-1]] & masks.take(lengths)
        for i, masks in enumerate(_KEY_MASKS)
    ]
    keys[-1] |= lengths.view(np.uint64) << np.uint64(56)
    return keys


def _write_to_buffer(buffer: np.ndarray, start: int, rows: np.ndarray) -> np.ndarray:
    """Write ``rows`` at ``start`` and return the buffer, reallocating if needed (only for very large texts)."""
    if start + len(rows) > len(buffer):
        return np.concatenate([buffer[:start], rows])
    buffer[start : start + len(rows)] = rows
    return buffer
