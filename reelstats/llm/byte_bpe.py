"""Byte-level BPE encoding and decoding over Arrow batches, using the ``tokenizers`` library.

The vocabulary is a ranks file with one base64-encoded token and its id per line. The library
operates on characters, so each byte is mapped to a printable character (Radford et al., 2019).
Decoding inverts that mapping and concatenates the bytes of all tokens before decoding them as
UTF-8, because a token may end mid-character. See ``word_encoder`` for the packed id format.
"""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, substring
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from reelstats.llm.columns import (
    unflatten_bytes,
    flatten_bytes,
    map_slices,
    to_valid_utf8,
)
from reelstats.llm.word_encoder import ID_BYTES, ID_TYPE, WordEncoder

# Pre-tokenization pattern that the ranks files were trained with. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    remapped = {byte: chr(256 + index) for index, byte in enumerate(invisible_bytes)}
    return {byte: remapped.get(byte, chr(byte)) for byte in range(256)}


def load_tokenizer(ranks_path: str) -> Tokenizer:
    """Load a BPE tokenizer with no special tokens, ordering merges by the merged token's rank."""
    byte_encoder = bytes_to_unicode()
    lines = Path(ranks_path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode_texts(
    docs: DataFrame, ranks_path: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add or replace the ``tokens`` column. Null text yields no tokens.

    The struct holds the packed ``ids`` of the full text and each token's ``starts`` and ``ends``
    offsets in code points. Tokens that split a character each span the whole character.
    ``decode_again`` adds ``decoded``, the bytes decoded from the ids, without a second UDF call.
    """
    tokenizer = load_tokenizer(ranks_path)
    encoder = WordEncoder(docs.sparkSession, tokenizer)
    decoder = _Spelling.of(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        ids = encoder.encode(*_split_words(data, text_offsets))
        fields = {
            "ids": ids.cast(pa.binary()),
            **decoder.offsets(ids, data, text_offsets),
        }
        if decode_again:
            fields["decoded"] = decoder.decode(ids)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    fields_ddl = "ids: binary, starts: array<int>, ends: array<int>"
    fields_ddl += ", decoded: binary" if decode_again else ""
    return docs.withColumn(
        "tokens", map_slices(encode, to_valid_utf8("text"), f"struct<{fields_ddl}>")
    )


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode the packed ids in ``ids_col`` into ``decoded`` (raw bytes) and ``decoded_text``.

    If a chunk of ids starts or ends mid-character, the text contains U+FFFD there, but the bytes
    can still be concatenated with those of adjacent chunks. An unknown id decodes to U+FFFD, null
    decodes to an empty value, and trailing bytes after the last complete id are ignored.
    """
    decoder = _Spelling.of(load_tokenizer(ranks_path))
    packed_ids = coalesce(ids_col, lit(b""))
    complete_ids = substring(
        packed_ids, 1, length(packed_ids) - length(packed_ids) % ID_BYTES
    )
    decoded_df = df.withColumn(
        "decoded", map_slices(decoder.decode, complete_ids, "binary")
    )
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded").cast("string"))
    )


def _split_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space adjacent to visible ASCII, where ``SPLIT_PATTERN`` always splits."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, word_offsets).view(pa.large_string()), np.searchsorted(
        word_offsets, text_offsets
    )


@dataclass(frozen=True)
class _Spelling:
    """A lookup table from token id to bytes. The last entry is the fallback for unknown ids."""

    tokens: pa.Array

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_Spelling":
        byte_decoder = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in tokenizer.get_vocab().items()
        }
        tokens = [
            bytes_by_id.get(token_id, _UNKNOWN_TOKEN)
            for token_id in range(max(bytes_by_id) + 2)
        ]
        return cls(pa.array(tokens, pa.large_binary()))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, row_offsets = flatten_bytes(packed_ids)
        token_bytes = self.tokens.take(
            np.minimum(ids.view(ID_TYPE), len(self.tokens) - 1)
        )
        data, token_offsets = flatten_bytes(token_bytes)
        return unflatten_bytes(data, token_offsets[row_offsets // ID_BYTES]).cast(
            pa.binary()
        )

    def offsets(
        self, packed_ids: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> dict:
        ids, row_offsets = flatten_bytes(packed_ids)
        row_offsets = (row_offsets // ID_BYTES).astype(np.int32)
        token_lengths = pc.binary_length(self.tokens).to_numpy()[ids.view(ID_TYPE)]
        byte_ends = np.cumsum(token_lengths)
        cumulative_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=cumulative_chars[1:])
        text_char_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(row_offsets)
        )
        starts = cumulative_chars[byte_ends - token_lengths + 1] - 1 - text_char_starts
        ends = cumulative_chars[byte_ends] - text_char_starts
        return {
            "starts": pa.ListArray.from_arrays(row_offsets, starts),
            "ends": pa.ListArray.from_arrays(row_offsets, ends),
        }
