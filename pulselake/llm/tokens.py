"""Batch tokenization that matches the `tokenizers` library exactly while encoding each distinct word only once.

A byte-level BPE never merges across certain boundaries, such as the space before a word. Texts are split at those
boundaries with NumPy, only uncached words go through the tokenizer, and their token ids are gathered with Arrow. Other
tokenizer types fall back to encoding whole texts.
"""

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pulselake.llm.batches import broadcast_model

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Fits about half a million words. A lookup needs several times this much memory.
_CACHE_BYTES = 20 << 20
_WORDS_PER_CALL, _CALLS_PER_BATCH = 256, 256
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def broadcast_encoder(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast a `TokenEncoder` built from the tokenizer file `name` in `folder` (default: $TOKENIZER_DIR).

    Executors do not need access to the file. The broadcast lives as long as the Python worker, so its word cache is
    reused across tasks.
    """
    tokenizer_json = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    return broadcast_model(spark, TokenEncoder(tokenizer_json))


class TokenEncoder:
    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        settings = json.loads(tokenizer_json)
        self._has_word_cuts = _has_word_cuts(settings)
        added_token_lead_bytes = bytes(
            token["content"].encode()[0] for token in settings["added_tokens"]
        )
        self._starts_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES + added_token_lead_bytes
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null UTF-8 `texts`, returning the concatenated token ids and their len(texts) + 1 offsets."""
        if not self._has_word_cuts:
            encoded = pa.array(self._encode_whole(texts), _TOKEN_IDS_TYPE)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        pa.default_memory_pool().release_unused()
        data, offsets = _unpack_binary_array(texts)
        is_boundary = self._cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _pack_binary_array(data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return token_lengths

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries that no token can span.

        These fall before a space or newline that precedes a word, and between a letter and a period or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[space_indices] = self._starts_word[data[space_indices + 1]]
        is_boundary[offsets[1:] - 1] = False
        punctuation_indices = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[punctuation_indices] = self._is_letter[
            data[punctuation_indices - 1]
        ]
        return is_boundary

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            midpoint = len(self._words) // 2
            self._words, self._word_ids = (
                self._words[:midpoint],
                self._word_ids[:midpoint],
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word.

        Adjacent words that meet at a token boundary are encoded together, then split apart using token byte lengths.
        """
        data, offsets = _unpack_binary_array(words)
        is_chunk_start = ~self._cuts(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        token_ids = np.fromiter(
            chain.from_iterable(
                self._encode_whole(_pack_binary_array(data, offsets[is_chunk_start]))
            ),
            np.uint32,
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    def _encode_whole(self, texts: pa.BinaryArray):
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = [
                text.decode(errors="replace")
                for text in texts.slice(start, _CALLS_PER_BATCH).to_pylist()
            ]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _has_word_cuts(settings: dict) -> bool:
    """Check for a plain byte-level BPE whose added tokens neither span a word boundary nor strip whitespace."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    allowed_chars = set(
        string.ascii_letters + string.digits + string.punctuation
    ) - set(".,")
    return (
        settings["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            [
                pre_tokenizer["add_prefix_space"],
                settings["normalizer"],
                settings["truncation"],
                settings["padding"],
            ]
        )
        and all(
            set(token["content"]) <= allowed_chars
            and not (token["lstrip"] or token["rstrip"])
            for token in settings["added_tokens"]
        )
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _unpack_binary_array(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts` and the offsets that delimit each text."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
