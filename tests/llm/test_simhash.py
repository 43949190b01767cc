"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelstats.llm import simhash
from tests.comparing import assert_rows_equal, to_rows
from tests.llm.samples import (
    COLLIDING_DOCS_SCHEMA,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_colliding_columns,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    is_set = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(majority << bit for bit, majority in enumerate(is_set)))


def reference_groups(fingerprints: list[int], radius: int = 4) -> list[tuple]:
    bits = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(fingerprints))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.where(adjacency, labels, len(fingerprints)).min(axis=1)
    return list(zip(range(len(fingerprints)), fingerprints, labels.tolist()))


def flip_random_bits(rng: random.Random, bits: int, count: int, among: int = 64) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(among), count))


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_bit_difference_within_radius(radius):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64).view(np.int64)
    masks = simhash.covering_masks(radius)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    covered_by_first_mask = differences[differences & masks[0] == 0]
    refined_masks = simhash.covering_masks(radius, masks[0])
    assert np.any(
        [covered_by_first_mask & mask == 0 for mask in refined_masks], axis=0
    ).all()
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


def test_fingerprints_and_groups_match_reference_implementation(frame):
    texts = [*EDGE_CASE_TEXTS, "a b c d " * 9, prose(0, 60_000)]
    texts += [prose(seed % 9, 900) + f" ending {seed}" for seed in range(40)]
    expected = reference_groups([reference_simhash(text) for text in texts])
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(
        simhash.find_near_duplicates(frame(DOCS_SCHEMA, list(enumerate(texts)))),
        expected,
    )


@pytest.mark.parametrize("bucket_size", [4096, 64])
def test_grouping_preserves_connectivity_of_chains_and_dense_clusters(
    frame, no_broadcast, bucket_size
):
    rng = random.Random(bucket_size)
    chain, centre = [0], rng.getrandbits(64)
    for step in range(300):
        chain.append(flip_random_bits(rng, chain[-1], 4 if step % 40 else 5))
    cluster = [
        flip_random_bits(rng, centre, rng.randrange(9), among=24) for _ in range(700)
    ]
    fingerprints = list(map(signed, chain + cluster + [centre] * 500))
    rng.shuffle(fingerprints)
    groups_df = simhash.group_fingerprints(
        frame(FINGERPRINTS_SCHEMA, list(enumerate(fingerprints))), 4, bucket_size
    )
    assert_rows_equal(groups_df, reference_groups(fingerprints))


def test_dense_cluster_has_bounded_bucket_size_and_edge_count(frame):
    cluster = [(0, signed(1 << a | 1 << b)) for a, b in combinations(range(64), 2)]
    fingerprints_df = frame(FINGERPRINTS_SCHEMA, cluster).select("fingerprint")
    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, 4, bucket_size=256)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.agg({"count": "max"}).first()[0] <= 2 * 256 + 64
    assert simhash.link_fingerprints(fingerprints_df).count() < 10 * len(cluster)


def test_dedup_keeps_one_unchanged_row_per_group(frame):
    expected_rows = [
        (1, prose(1, 900)),
        (1, prose(2)),
        (None, prose(3)),
        (5, None),
        (7, prose(4)),
    ]
    duplicate_rows = [
        (2, prose(1, 900) + " more"),
        (None, prose(2)),
        (6, " "),
        (7, prose(4)),
    ]
    docs = frame(
        COLLIDING_DOCS_SCHEMA, with_colliding_columns(duplicate_rows + expected_rows)
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(to_rows(deduped_df)) == Counter(
        with_colliding_columns(expected_rows)
    )


def test_dedup_shuffles_texts_once(frame, no_broadcast, capsys):
    simhash.drop_near_duplicates(frame(DOCS_SCHEMA, [(1, "a"), (2, "b")])).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*(?:row|first)#", capsys.readouterr().out))
        == 1
    )


def test_empty_input(frame):
    assert simhash.find_near_duplicates(frame(DOCS_SCHEMA, [])).collect() == []
