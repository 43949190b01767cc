"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from reelstats.llm import byte_bpe
from reelstats.llm.word_encoder import vocabulary_path
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_split_boundary_texts() -> list[str | None]:
    """Generate random strings that exercise the boundaries of the pre-tokenization regex."""
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r\x1c\x85\xa0\u3000aZé1٣.!'日🙂\u0301",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    chars_below_surrogates = "".join(map(chr, range(0xD800)))
    return [*EDGE_CASE_TEXTS, *texts, chars_below_surrogates]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(frame, name):
    encoding = load_tiktoken_encoding(name)
    texts = [*generate_split_boundary_texts(), prose(0, 400_000), "after"]
    docs = frame(DOCS_SCHEMA, list(enumerate(texts))).coalesce(2)
    encoded = byte_bpe.encode_texts(docs, vocabulary_path(name), decode_again=True)
    rows = encoded.select("doc_id", "tokens.ids", "tokens.decoded").collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        text = texts[doc_id] or ""
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(
            text
        ), text[:80]
        assert decoded == text.encode()


def test_offsets_match_reference_tokenizer(frame):
    path = vocabulary_path(RANKS_FILE)
    tokenizer = byte_bpe.load_tokenizer(path)
    docs = frame(DOCS_SCHEMA, list(enumerate(generate_split_boundary_texts())))
    for _, text, tokens in byte_bpe.encode_texts(docs.coalesce(2), path).collect():
        assert (
            list(zip(tokens.starts, tokens.ends))
            == tokenizer.encode(text or "").offsets
        )


def test_decode_handles_partial_utf8_and_unknown_ids(frame):
    ids = np.array(load_tiktoken_encoding(RANKS_FILE).encode_ordinary("a𝒳b"), "<u4")
    id_buffers = [
        ids.tobytes(),
        ids[:2].tobytes(),
        ids[2:].tobytes(),
        b"\xff" * 5,
        b"",
        None,
    ]
    decoded = byte_bpe.decode_ids(
        frame("ids binary", list(zip(id_buffers))), vocabulary_path(RANKS_FILE)
    )
    full, prefix, suffix, *others = decoded.collect()
    assert full.decoded_text == (prefix.decoded + suffix.decoded).decode() == "a𝒳b"
    assert (
        prefix.decoded_text == "a\ufffd" and suffix.decoded_text.lstrip("\ufffd") == "b"
    )
    assert [row.decoded_text for row in others] == ["\ufffd", "", ""]


def test_encode_handles_duplicate_null_rows_and_empty_input(frame):
    path = vocabulary_path(RANKS_FILE)
    schema = f"{DOCS_SCHEMA}, tokens string, ids string"
    rows = byte_bpe.encode_texts(
        frame(schema, [(None, None, "x", "y")] * 2), path
    ).collect()
    assert rows == [(None, None, (b"", [], []), "y")] * 2
    assert byte_bpe.encode_texts(frame(schema, []), path).collect() == []
