"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Natural text repeats words, and the library spends most of its time re-encoding them. A byte-level BPE
never merges across certain boundaries, so texts are split there and only the pieces missing from the
worker's cache are encoded. The resulting ids are identical to those from encoding each text in full.
"""

import json
import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weirhouse.llm.piece_cache import PieceCache
from weirhouse.llm.words import sizes_to_offsets, to_bytes_and_offsets, to_binary_array

# The dtype of token ids in binary columns and checksums.
ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_PIECES_PER_STRING = 64


def default_vocabulary_path() -> str:
    """Return the path of the byte-level vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """A tokenizer for use in Spark tasks. The vocabulary file is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, vocabulary_path: str | None = None):
        tokenizer_json = Path(vocabulary_path or default_vocabulary_path()).read_text(
            encoding="utf-8"
        )
        self._by_pieces = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        # Workers reuse broadcast values across tasks, so state added to this dictionary persists too.
        self._worker = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        token_ids, offsets = (
            self._encode_by_pieces(texts)
            if self._by_pieces
            else self._encode_whole(texts)
        )
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _state(self) -> dict:
        state = self._worker.value
        if "tokenizer" not in state:
            # Default to a single thread, since Spark allocates the other cores to other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state.update(
                tokenizer=tokenizer,
                token_bytes=_token_bytes(tokenizer),
                known=PieceCache(),
            )
        return state

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._state()["tokenizer"]
        token_ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(token_ids), sizes_to_offsets(list(map(len, token_ids)))

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        cache = self._state()["known"]
        entries = cache.find(data, split_offsets)
        if len(cache_misses := np.flatnonzero(entries == 0)):
            uncached = (
                to_binary_array(data, split_offsets)
                .take(cache_misses)
                .dictionary_encode()
            )
            pieces = to_bytes_and_offsets(uncached.dictionary)
            entries[cache_misses] = cache.add(
                *pieces, *to_bytes_and_offsets(self._encode_pieces(*pieces))
            )[uncached.indices.to_numpy()]
        id_bytes, piece_offsets = to_bytes_and_offsets(cache.values(entries))
        return (
            id_bytes.view(ID_TYPE),
            piece_offsets[np.searchsorted(split_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode pieces, concatenating them wherever the tokenizer will split them again. Token byte lengths
        determine where each piece's ids end.
        """
        state = self._state()
        is_string_boundary = ~_safe_split_mask(data)[offsets]
        is_string_boundary[::_PIECES_PER_STRING] = True
        strings = (
            to_binary_array(data, offsets[is_string_boundary])
            .view(pa.large_string())
            .to_pylist()
        )
        encode = partial(state["tokenizer"].encode_batch_fast, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encode([string])[0].ids for string in strings), ID_TYPE
        )
        return to_binary_array(
            token_ids,
            np.searchsorted(sizes_to_offsets(state["token_bytes"][token_ids]), offsets)
            * ID_TYPE.itemsize,
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    lookup = np.zeros(max(byte_lengths) + 1, np.int32)
    lookup[list(byte_lengths)] = list(byte_lengths.values())
    return lookup


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the standard byte-level pre-tokenizer is guaranteed to split.

    It splits before a space or line feed that follows non-whitespace, and before a comma or period
    that follows an ASCII letter. All multi-byte whitespace starts with byte C2, E1, E2 or E3.
    """
    ends_non_whitespace = data > 0x20
    ends_non_whitespace[1:] &= data[:-1] != 0xC2
    ends_non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    prev_lower, next_byte = data[:-1] | 0x20, data[1:]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = ends_non_whitespace[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    split_mask[1:-1] |= (
        (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
        & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )
    return split_mask


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, for which piecewise encoding is exact."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    crosses_split = (
        token["lstrip"]
        or token["rstrip"]
        or _safe_split_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config.get("added_tokens", ())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(crosses_split)
    )
