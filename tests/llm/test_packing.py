"""Tests for sequence packing, including brute-force comparisons and token round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstats.llm import packing
from reelstats.llm.word_encoder import vocabulary_path
from tests.comparing import assert_rows_equal, to_rows
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

WORD_BPE_FILE = "word_bpe_49k.json"
PIECES_SCHEMA = "doc_id long, start long, length long"
piece_counts = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5)


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None)
@given(piece_counts, st.integers(0, 90))
def test_find_best_fill_matches_brute_force(counts, capacity):
    best_fill = packing.find_best_fill(sorted(counts, reverse=True), counts, capacity)
    subset_sums = map(
        sum, product(*(range(0, n * size + 1, size) for size, n in counts.items()))
    )
    assert best_fill <= Counter(counts)
    assert sum(best_fill.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None)
@given(piece_counts, st.sampled_from([1, 10**12]))
def test_plan_is_compact_and_uses_every_piece_once(counts, scale):
    counts, used_counts = {length: n * scale for length, n in counts.items()}, Counter()
    plan = list(packing.plan_sequences(counts, 40))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 40
        used_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert used_counts == counts and len(plan) < 40


@pytest.mark.parametrize("vocabulary", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(frame, vocabulary):
    rng = random.Random(0)
    path = vocabulary_path(vocabulary)
    fragments = [
        *"  \n\xa0aİΣ1.,'\u0301\u0323\u1100\u1161\u0958\ufb01🙂",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 3 * n) for n in range(60)),
        prose(0, 20_000),
        "a " * 127,
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    docs = frame(
        f"{DOCS_SCHEMA}, start string, ids string", list(enumerate(texts))
    ).coalesce(2)
    packed_df = packing.pack_pieces(
        packing.cut_pieces(docs, path, end_id=2, capacity=128), 128
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 0, 128).collect()
    }

    ids_by_doc = defaultdict(list)
    offsets = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        assert piece.start == len(ids_by_doc[piece.doc_id, piece.doc_tokens])
        ids = unpack_token_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        ids_by_doc[piece.doc_id, piece.doc_tokens] += ids
        offsets[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    assert ids_by_doc == {
        (n, len(encoding) + 1): [*encoding.ids, 2]
        for n, encoding in enumerate(encodings)
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, row in sequences.items():
        assert sorted(offsets[sequence_id]) == list(range(row.n_tokens))
        assert len(unpack_token_ids(row.ids)) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 128
        )
    assert sum(128 - row.n_tokens for row in sequences.values()) < 0.005 * 128 * len(
        sequences
    )


@pytest.mark.parametrize(
    "text", ["plain Words. Änd, marks.", "aİb plain", "it's. a.. a,. . , 1."]
)
def test_word_boundaries_are_detected_with_or_without_offsets(frame, text):
    path = vocabulary_path(WORD_BPE_FILE)
    (piece,) = packing.cut_pieces(
        frame(DOCS_SCHEMA, [(1, text)]), path, end_id=2
    ).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(piece.ids) == [*expected, 2]


def test_skewed_lengths_pack_tightly_regardless_of_partitioning(frame):
    rng = random.Random(1)
    # The pieces come from splitting 1,000 full sequences, so a zero-padding packing exists.
    split_points = [rng.randrange(1, 2596) for _ in range(1000)]
    lengths = [
        length for split in split_points for length in (1500, split, 2596 - split)
    ]
    rows = [(n, 0, length, "old") for n, length in enumerate(lengths)]
    pieces = frame(f"{PIECES_SCHEMA}, offset string", rows)
    packed_rows = to_rows(packing.pack_pieces(pieces))
    assert len({row[3] for row in packed_rows}) * 4096 < 1.005 * sum(
        row[2] for row in rows
    )
    assert_rows_equal(packing.pack_pieces(pieces.repartition(7)), packed_rows)


@settings(deadline=None)
@given(piece_counts, st.sampled_from([0, 0.01, 0.2]))
def test_plan_respects_padding_limit(counts, max_padding):
    counts = {length: 1000 * n for length, n in counts.items()}
    _, plan = packing.plan_within_padding_limit(counts, 40, max_padding)
    total_tokens = sum(length * n for length, n in counts.items())
    assert (
        sum(sum(pattern.elements()) * repeats for pattern, repeats in plan)
        == total_tokens
    )
    assert (sum(repeats for _, repeats in plan) - 1) * 40 <= total_tokens * (
        1 + max_padding
    )


def test_pieces_with_complementary_lengths_are_not_split():
    assert (
        packing.plan_within_padding_limit({2100: 500, 1996: 500, 4096: 7}, 4096, 0.01)[
            0
        ]
        == 4096
    )
    assert (
        packing.plan_within_padding_limit({2100: 500, 4096: 7}, 4096, 0.01)[0] == 2048
    )


def test_documents_just_over_half_capacity_are_split_to_limit_padding(frame):
    texts = ["a b c " * 22] * 300 + [None, prose(1, 300)]
    path = vocabulary_path(WORD_BPE_FILE)
    packed_df = packing.pack_documents(
        frame(DOCS_SCHEMA, list(enumerate(texts))), path, 2, capacity=128
    )
    ids_by_doc = defaultdict(list)
    offsets = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
        offsets[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    assert ids_by_doc == {n: [*encoding.ids, 2] for n, encoding in enumerate(encodings)}
    assert all(
        sorted(used) == list(range(128))[: len(used)] for used in offsets.values()
    )
    assert (len(offsets) - 1) * 128 < 1.01 * sum(map(len, ids_by_doc.values()))


def test_packs_documents_with_null_and_duplicate_ids(frame):
    docs = frame(DOCS_SCHEMA, [(None, None), (1, ""), (1, "")])
    packed_df = packing.pack_pieces(
        packing.cut_pieces(docs, vocabulary_path(WORD_BPE_FILE), end_id=2)
    )
    positions_df = packed_df.select("doc_id", "sequence_id", "offset")
    assert_rows_equal(positions_df, [(None, 0, 0), (1, 0, 1), (1, 0, 2)])


def test_digest_replaces_token_ids(frame):
    docs = frame(DOCS_SCHEMA, [(1, prose(1)), (2, None)])
    path = vocabulary_path(WORD_BPE_FILE)
    pieces = packing.cut_pieces(docs, path, 2, 64).collect()
    expected = [(*piece[:4], zlib.crc32(piece.ids)) for piece in pieces]
    assert_rows_equal(packing.cut_pieces(docs, path, 2, 64, zlib.crc32), expected)


def test_handles_empty_input_and_rejects_oversized_pieces(frame):
    assert packing.pack_pieces(frame(PIECES_SCHEMA, [])).collect() == []
    assert (
        packing.pack_documents(
            frame(DOCS_SCHEMA, []), vocabulary_path(WORD_BPE_FILE), 2
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(frame(PIECES_SCHEMA, [(1, 0, 4097)]))
