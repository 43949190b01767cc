"""Tests for one-permutation MinHash against a reference implementation and exact Jaccard similarity."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import count, count_distinct

from reelstats.llm.minhash import (
    MinHasher,
    fingerprint_to_hex,
    shingle_hashes,
    with_fingerprint,
)
from tests.llm.samples import (
    COLLIDING_DOCS_SCHEMA,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_colliding_columns,
)


def spark_xxhash64(*values: tuple[int, int]) -> int:
    """Compute Spark's xxhash64 of integers given as (value, byte width) pairs."""
    seed = 42
    for value, width in values:
        seed = xxhash.xxh64_intdigest(
            value.to_bytes(width, "little", signed=True), seed
        )
    return seed - (seed >> 63 << 64)


def reference_fingerprint(hashes: list[int]) -> str:
    min_hash_by_bin = {
        (value >> 56) + 128: value for value in sorted(hashes, reverse=True)
    }
    hex_digits = ""
    for bin_id in range(256):
        probes = [
            spark_xxhash64((bin_id, 4), (attempt, 4)) % 256 for attempt in range(12)
        ]
        fallback_bin = min(
            min_hash_by_bin,
            key=lambda candidate: spark_xxhash64((bin_id, 4), (-1 - candidate, 4)),
        )
        source_bin = next(
            candidate
            for candidate in [bin_id, *probes, fallback_bin]
            if candidate in min_hash_by_bin
        )
        hex_digits += (
            f"{spark_xxhash64((min_hash_by_bin[source_bin], 8), (bin_id, 4)) % 16:x}"
        )
    return hex_digits


def jaccard(left: str, right: str) -> float:
    word_lists = (text.lower().split() for text in (left, right))
    a, b = (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in word_lists
    )
    return len(a & b) / len(a | b)


def test_fingerprint_matches_reference_implementation(frame):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, n) for n in (5, 6, 30, 300, 5000))]
    columns = shingle_hashes("text"), fingerprint_to_hex(
        MinHasher().fingerprint("text")
    )
    for hashes, hex_digits in (
        frame(DOCS_SCHEMA, list(enumerate(texts))).select(*columns).collect()
    ):
        assert hex_digits == reference_fingerprint(hashes)


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(512, 1), MinHasher(128, 16)])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(frame, hasher):
    pairs = []
    for seed in range(150):
        words = prose(seed, (12, 100, 1500)[seed % 3]).split()
        n_shared = len(words) * (seed % 10) // 9
        edited = words[:n_shared] + prose(1000 + seed, len(words) - n_shared).split()
        pairs.append((" ".join(words), " ".join(edited)))
    pairs_df = frame("a string, b string", pairs)
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in "ab")
    )
    estimates = np.array(
        fingerprints_df.select(hasher.likeness("a", "b")).collect()
    ).ravel()
    errors = estimates - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.2
    assert estimates.min() == 0 and (estimates[9::10] == 1).all()


def test_fingerprint_does_not_truncate_long_texts(frame):
    hasher, prefix = MinHasher(), prose(1, 100_000)
    pair_df = frame("a string, b string", [(prefix, f"{prefix} {prose(2, 100_000)}")])
    similarity = hasher.likeness(hasher.fingerprint("a"), hasher.fingerprint("b"))
    assert pair_df.select(similarity).first()[0] == pytest.approx(0.5, abs=0.12)


def test_with_fingerprint_handles_edge_cases_without_python_udfs_or_shuffle(
    frame, capsys
):
    rows = with_colliding_columns([(None, None), (1, ""), (1, ""), (2, " \n")])
    docs = frame(COLLIDING_DOCS_SCHEMA, rows).coalesce(1)
    fingerprinted_df = with_fingerprint(docs)
    assert fingerprinted_df.columns == docs.columns
    assert fingerprinted_df.agg(count("*"), count_distinct("fingerprint")).first() == (
        4,
        1,
    )
    assert with_fingerprint(frame(DOCS_SCHEMA, [])).collect() == []
    fingerprinted_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("bins, bits", [(100, 4), (8, 4), (256, 3)])
def test_rejects_bins_and_bits_that_cannot_be_packed(bins, bits):
    with pytest.raises(ValueError):
        MinHasher(bins, bits)
