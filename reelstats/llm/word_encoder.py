"""Tokenization of Arrow batches with ``tokenizers``, encoding each distinct word only once.

Token ids are *packed* throughout as the bytes of little-endian unsigned 32-bit integers. They can
be read with ``numpy.frombuffer(ids, "<u4")`` or appended directly to a training file.
"""

import os
from collections.abc import Iterator
from itertools import batched, chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from reelstats.llm.columns import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_MAX_CACHE_BYTES = 64 << 20
_MAX_CACHED_WORD_LENGTH = 32
_WORD_BATCH_SIZE = 256


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts that are already split at boundaries no token can span.

    Most words in a corpus are repeats, so each worker process keeps a bounded word-to-ids cache.
    The cache is stored alongside the broadcast tokenizer so that it persists across tasks.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        self._reads_words = _reads_words(tokenizer)
        self._ends_word = _word_end_mask(tokenizer) if self._reads_words else None
        self._per_worker = spark.sparkContext.broadcast((tokenizer, []))

    def encode_whole(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed ids, splitting it into words if the tokenizer allows it."""
        if self._reads_words:
            return self.encode(*_pretokenize(texts))
        return self.encode(texts, np.arange(len(texts) + 1))

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return each text's packed ids; consecutive ``text_offsets`` delimit its ``words``."""
        encoded = words.dictionary_encode()
        data, word_offsets = flatten_bytes(
            self._packed(encoded.dictionary).take(encoded.indices)
        )
        return unflatten_bytes(data, word_offsets[text_offsets])

    def _packed(self, distinct_words: pa.Array) -> pa.Array:
        tokenizer, cached_batches = self._per_worker.value
        schema = pa.schema({"word": distinct_words.type, "ids": pa.large_binary()})
        cache = pa.Table.from_batches(cached_batches, schema)
        match_indices = pc.index_in(cache["word"], distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        # Group alphabetic words together so most batches take the fast path that needs no offsets.
        miss_indices = miss_indices[
            pc.array_sort_indices(
                pc.utf8_is_alpha(distinct_words.take(miss_indices))
            ).to_numpy()
        ]
        new_words = distinct_words.take(miss_indices)
        new_entries = pa.record_batch(
            [new_words, self._tokenize(tokenizer, new_words)], schema
        )
        if cache.nbytes < _MAX_CACHE_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            cached_batches += filter(len, [new_entries.filter(is_cacheable)])
        ids = pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_entries["ids"]]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = self._encode_run if self._reads_words else _encode_individually
        ids, offsets = [], [[0]]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE):
            batch_ids, end_offsets = encode(tokenizer, batch)
            offsets.append(len(ids) + end_offsets)
            ids += batch_ids
        return unflatten_bytes(
            np.array(ids, ID_TYPE).view(np.uint8), np.concatenate(offsets) * ID_BYTES
        )

    def _encode_run(
        self, tokenizer: Tokenizer, words: tuple[str, ...]
    ) -> tuple[list, np.ndarray]:
        """Like ``_encode_joined``, with a fast path when end-of-word tokens mark the boundaries."""
        if self._ends_word is not None and all(map(str.isalpha, words)):
            ids = tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            if len(end_offsets) == len(words):
                return ids, end_offsets
        return _encode_joined(tokenizer, words)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and before a word's trailing period or comma if it follows a-z."""
    words = pc.ascii_split_whitespace(texts)
    (data, offsets), text_offsets = (
        flatten_bytes(words.values),
        words.offsets.to_numpy(),
    )
    to_split = np.flatnonzero(np.diff(offsets) > 1)
    last_byte = data[offsets[to_split + 1] - 1]
    to_split = to_split[(last_byte == ord(".")) | (last_byte == ord(","))]
    prev_byte = data[offsets[to_split + 1] - 2]
    to_split = to_split[(prev_byte >= ord("a")) & (prev_byte <= ord("z"))]
    parts = unflatten_bytes(
        data, np.insert(offsets, to_split + 1, offsets[to_split + 1] - 1)
    )
    return parts.view(pa.large_string()), text_offsets + np.searchsorted(
        to_split, text_offsets
    )


def _reads_words(tokenizer: Tokenizer) -> bool:
    """Check that encoding words and punctuation separately gives the same ids as the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if pre_tokenizer is None or len(pre_tokenizer.pre_tokenize_str("a. b,")) != 4:
        return False
    probe = " One  two,\tthree.\n\n4 's\r\nfive\x0bsix\x0cseven eight"
    words = tuple(_pretokenize(pa.array([probe]))[0].to_pylist())
    ids, end_offsets = _encode_individually(tokenizer, words)
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    return expected_ids == list(ids) and np.array_equal(
        end_offsets, _encode_joined(tokenizer, words)[1]
    )


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if some word ends cannot be marked."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    if not suffix or any(char + suffix not in vocabulary for char in alphabet):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_word_end


def _encode_individually(
    tokenizer: Tokenizer, words: tuple[str, ...]
) -> tuple[Iterator, np.ndarray]:
    """Encode each word separately, returning the concatenated ids and each word's end offset."""
    encodings = tokenizer.encode_batch_fast(list(words), add_special_tokens=False)
    ids = [encoding.ids for encoding in encodings]
    return chain.from_iterable(ids), np.cumsum(list(map(len, ids)))


def _encode_joined(
    tokenizer: Tokenizer, words: tuple[str, ...]
) -> tuple[list, np.ndarray]:
    """Like ``_encode_individually`` at half the cost: encode one joined text, split by offsets."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
    next_word_starts = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
    return encoding.ids, np.searchsorted(token_starts, next_word_starts)
