"""Compress blocks of token ids with an adaptive context-mixing range coder.

Three models predict the next id. The order-2 and order-1 models each predict the id that recently
followed the previous two ids or the previous id, with a confidence counter. The order-0 model tracks the
frequency of each id among those that both missed. The coder splits its range among the three using
mixing weights learned separately for each combination of confidences. The decoder replays the same
updates, so no statistics are stored, and the models are reset for each block.

A block is split into lanes that share the models and advance in lockstep, each with its own range.
Each step therefore processes thousands of ids in a few vectorized operations.

Block layout: a header (id count, lane count, alphabet size, table size in bytes, CRC-32 of the ids), a
deflated table (the delta-encoded distinct ids, then each lane's word count), and the lanes' 32-bit words.
"""

import struct
import zlib

import numpy as np

from weirhouse.llm.tokens import ID_TYPE

MAX_BLOCK_IDS = 1 << 20

_HEADER_FORMAT = "<5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Avoid a power of two, which would make lanes compete for the same cache lines.
_IDS_PER_LANE = 250
_WEIGHT_BITS = 10
_ORDER_2_BITS = 17
_REFRESH_STEPS = 32

_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)

# A prediction is packed as 4 * symbol + confidence. A mixing context is 8 * order-2 confidence
# + 2 * order-1 confidence + 1 if the predictions agree. An event is 4 * mixing context + 2 * order-2 hit + order-1 hit.
_NUM_CONTEXTS = 32
_EVENTS = np.arange(4 * _NUM_CONTEXTS, dtype=np.int32)
# The model that encodes each of the four outcomes. The models' subranges are laid out in the order 0, 1, 2.
_MODEL_BY_OUTCOME = [0, 1, 2, 2]


def _confidence_deltas(confidence: np.ndarray, hit: np.ndarray) -> np.ndarray:
    return np.where(hit, confidence < 3, -1 * (confidence > 0)).astype(np.int32)


_ORDER_2_DELTAS = _confidence_deltas(_EVENTS >> 5, _EVENTS & 2)
_ORDER_1_DELTAS = _confidence_deltas(_EVENTS >> 3 & 3, _EVENTS & 1)
# Masks for each model's confidence and hit bits in an event. All are zero after a miss at zero confidence.
_ORDER_2_STATE_MASK = 0b1100010
_ORDER_1_STATE_MASK = 0b0011001


class _ContextModels:
    """Adaptive model state mirrored by the encoder and decoder. Symbols index the block's distinct ids from 0."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self.alphabet = alphabet_size
        self.frequency_bits = max(16, (alphabet_size - 1).bit_length() + 1)
        self.total_bits = np.uint64(_WEIGHT_BITS + self.frequency_bits)
        self._order_2 = np.zeros(1 << _ORDER_2_BITS, np.int32)
        self._order_1 = np.zeros(alphabet_size, np.int32)
        self._symbol_counts = np.zeros(alphabet_size, np.int64)
        self._event_counts = np.zeros(len(_EVENTS), np.int64)
        self._context_1 = self._context_2 = np.zeros(num_lanes, np.intp)
        self._uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Set both predictions for each lane and return its base event, the event code if both miss."""
        self._entry_2, self._entry_1 = self._order_2.take(
            self._context_2
        ), self._order_1.take(self._context_1)
        self.guess_2, self.guess_1 = self._entry_2 >> 2, self._entry_1 >> 2
        agree = (self.guess_2 == self.guess_1).view(np.uint8)
        return (
            (self._entry_2.astype(np.uint8) & 3) * 32
            + (self._entry_1.astype(np.uint8) & 3) * 8
            + agree * 4
        )

    def interval(
        self, base_events: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's coding interval, then update the models."""
        outcomes = (symbols == self.guess_2).view(np.uint8) * 2 + (
            symbols == self.guess_1
        ).view(np.uint8)
        events_u8 = base_events + outcomes
        events = events_u8.astype(np.intp)
        symbol_indices = symbols.astype(np.intp)
        # A hit uses its model's entire subrange, represented by entry 0 of the order-0 tables.
        entries = (symbol_indices + 1) * (outcomes == 0)
        weights = self.weights.take(events)
        starts = self.weight_starts.take(
            events
        ) + weights * self._frequency_starts.take(entries)
        sizes = weights * self._frequencies.take(entries)

        replacement = symbols << 2
        for table, contexts, current, deltas, state_mask in (
            (
                self._order_2,
                self._context_2,
                self._entry_2,
                _ORDER_2_DELTAS,
                _ORDER_2_STATE_MASK,
            ),
            (
                self._order_1,
                self._context_1,
                self._entry_1,
                _ORDER_1_DELTAS,
                _ORDER_1_STATE_MASK,
            ),
        ):
            table[contexts] = (
                current
                + deltas.take(events)
                + (replacement - current) * (events_u8 & state_mask == 0)
            )
        self._context_2 = (self._context_1 * 40503 + symbol_indices) & (
            (1 << _ORDER_2_BITS) - 1
        )
        self._context_1 = symbol_indices
        self._uncounted.append((entries, events))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return starts, sizes

    def symbol_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose order-0 intervals contain the given points."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(self.alphabet, dtype=np.int32),
                self._frequencies[1:].view(np.int64),
            )
        return self._symbol_at.take(points, mode="clip")

    def _refresh(self) -> None:
        """Recompute the order-0 frequencies and mixing weights from the accumulated counts."""
        if self._uncounted:
            entries, events = map(np.concatenate, zip(*self._uncounted))
            self._symbol_counts += np.bincount(entries, minlength=self.alphabet + 1)[1:]
            self._event_counts += (
                np.bincount(events, minlength=len(_EVENTS)) - self._event_counts // 4
            )
            self._uncounted = []
        frequencies = _quantize_counts(4 * self._symbol_counts + 1, self.frequency_bits)
        self._frequencies = np.append(1 << self.frequency_bits, frequencies).astype(
            np.uint64
        )
        self._frequency_starts = np.append(
            0, np.cumsum(frequencies) - frequencies
        ).astype(np.uint64)
        self._symbol_at = None

        outcome_counts = self._event_counts.reshape(_NUM_CONTEXTS, 4)
        weights = _quantize_counts(
            np.add.reduceat(outcome_counts, [0, 1, 2], axis=1) + [4, 1, 1], _WEIGHT_BITS
        )
        starts = (np.cumsum(weights, axis=1) - weights) << self.frequency_bits
        self.weights = weights[:, _MODEL_BY_OUTCOME].ravel().astype(np.uint64)
        self.weight_starts = starts[:, _MODEL_BY_OUTCOME].ravel().astype(np.uint64)


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts to positive integers that sum to at most ``2 ** bits`` along the last axis."""
    return 1 + counts * ((1 << bits) - counts.shape[-1]) // counts.sum(
        axis=-1, keepdims=True
    )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress between 1 and ``MAX_BLOCK_IDS`` token ids."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids, not {len(ids)}")
    ids = np.ascontiguousarray(ids, ID_TYPE)
    num_lanes = -(-len(ids) // _IDS_PER_LANE)
    num_steps = -(-len(ids) // num_lanes)
    ids_by_lane = np.pad(ids, (0, num_lanes * num_steps - len(ids)), "edge").reshape(
        num_lanes, num_steps
    )
    is_used = np.zeros(int(ids.max()) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    id_to_symbol = np.cumsum(is_used, dtype=np.int32) - 1

    models = _ContextModels(len(alphabet), num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, ~np.uint64(0))
    # One column per lane. A carry out of ``low`` is recorded with the next word and applies to the preceding one.
    words, carries = np.zeros((num_steps + 1) * num_lanes, np.uint32), np.zeros(
        (num_steps + 1) * num_lanes, bool
    )
    cursor = np.arange(num_lanes)
    has_carry = np.zeros(num_lanes, bool)
    for step_ids in ids_by_lane.T:
        starts, sizes = models.interval(models.predict(), id_to_symbol.take(step_ids))
        span >>= models.total_bits
        starts *= span
        span *= sizes
        low += starts
        has_carry |= low < starts
        renorm_lanes = np.flatnonzero(span <= _WORD_MASK)
        positions = cursor.take(renorm_lanes)
        renorm_low = low.take(renorm_lanes)
        words[positions], carries[positions] = renorm_low >> _WORD_BITS, has_carry.take(
            renorm_lanes
        )
        cursor[renorm_lanes], has_carry[renorm_lanes] = positions + num_lanes, False
        low[renorm_lanes], span[renorm_lanes] = (
            renorm_low << _WORD_BITS,
            span.take(renorm_lanes) << _WORD_BITS,
        )
    final_value = low + _WORD_MASK
    words[cursor], carries[cursor] = final_value >> _WORD_BITS, has_carry | (
        final_value < low
    )

    lengths = cursor // num_lanes + 1
    words, carries = (
        array.reshape(-1, num_lanes)[: lengths.max()] for array in (words, carries)
    )
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += carries[row]
        carries[row - 1] |= carries[row] & (words[row - 1] == 0)
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lengths])
        .astype(ID_TYPE)
        .tobytes(),
        1,
    )
    header = struct.pack(
        _HEADER_FORMAT, len(ids), num_lanes, len(alphabet), len(table), zlib.crc32(ids)
    )
    return (
        header
        + table
        + words[np.arange(len(words))[:, None] < lengths].astype(ID_TYPE).tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``ValueError`` on a checksum mismatch."""
    num_ids, num_lanes, alphabet_size, table_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    table = np.frombuffer(
        zlib.decompress(block[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), ID_TYPE
    )
    alphabet = np.cumsum(table[:alphabet_size], dtype=ID_TYPE)
    lengths = table[alphabet_size:]
    num_steps = -(-num_ids // num_lanes)
    words = np.zeros((num_steps + 2, num_lanes), np.uint32)
    is_stored = np.arange(lengths.max())[:, None] < lengths
    words[: len(is_stored)][is_stored] = np.frombuffer(
        block, ID_TYPE, offset=_HEADER_BYTES + table_bytes
    )

    models = _ContextModels(alphabet_size, num_lanes)
    offset = words[0].astype(np.uint64) << _WORD_BITS | words[1]
    span = np.full(num_lanes, ~np.uint64(0))
    cursor = np.arange(num_lanes) + 2 * num_lanes
    ids = np.empty((num_steps, num_lanes), ID_TYPE)
    for step in range(num_steps):
        base_events = models.predict()
        events = base_events.astype(np.intp)
        span >>= models.total_bits
        points = offset // span
        symbols = models.symbol_at(
            (points // models.weights.take(events)).view(np.int64)
        )
        symbols += (models.guess_1 - symbols) * (
            points >= models.weight_starts[1:].take(events)
        )
        symbols += (models.guess_2 - symbols) * (
            points >= models.weight_starts[2:].take(events)
        )
        ids[step] = alphabet.take(symbols)
        starts, sizes = models.interval(base_events, symbols)
        offset -= starts * span
        span *= sizes
        renorm_lanes = np.flatnonzero(span <= _WORD_MASK)
        positions = cursor.take(renorm_lanes)
        offset[renorm_lanes] = offset.take(renorm_lanes) << _WORD_BITS | words.take(
            positions
        )
        cursor[renorm_lanes], span[renorm_lanes] = (
            positions + num_lanes,
            span.take(renorm_lanes) << _WORD_BITS,
        )

    ids = ids.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
