"""Tests for exact deduplication against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reelstats.llm import exact_dedup
from reelstats.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from reelstats.llm.ranges import Ranges
from tests.comparing import assert_rows_equal, to_rows
from tests.llm.samples import (
    COLLIDING_DOCS_SCHEMA,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_colliding_columns,
)


def make_skewed_rows() -> list[tuple]:
    """Return rows where a third duplicate one text and many others differ only after a long prefix."""
    rng, prefix = random.Random(0), prose(0, 400)
    texts = (
        ["hot"] * 700
        + [prefix + str(rng.randrange(400)) for _ in range(1300)]
        + EDGE_CASE_TEXTS * 3
    )
    rng.shuffle(texts)
    return list(enumerate(texts, -50))


def compute_expected_groups(rows, choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return [
        (n, choose(ids), len(ids), n == choose(ids))
        for ids in groups.values()
        for n in ids
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_span_range_partitions(frame, keep, choose):
    rows = make_skewed_rows()
    assert_rows_equal(
        find_exact_duplicates(frame(DOCS_SCHEMA, rows), keep),
        compute_expected_groups(rows, choose),
    )


def test_hash_collisions_do_not_merge_distinct_texts(frame, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0))
    rows = make_skewed_rows()
    assert_rows_equal(
        find_exact_duplicates(frame(DOCS_SCHEMA, rows)),
        compute_expected_groups(rows, min),
    )


def test_range_partitions_are_balanced_under_skew(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(30_000).withColumn("text", text)
    key = struct("text", "id")
    partition_sizes = dict(
        df.groupBy(Ranges.sampled(df, key).number(key)).count().collect()
    )
    assert max(partition_sizes.values()) < 30_000 / 5


def test_dedup_shuffles_texts_once_without_python_udfs(frame, monkeypatch, capsys):
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    drop_exact_duplicates(frame(DOCS_SCHEMA, make_skewed_rows())).explain()
    sort_plan, _, result_plan = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert sort_plan.count("Exchange") == 1 and " Exchange" not in result_plan
    assert not re.search("Python|Pandas|Arrow", sort_plan + result_plan)


def test_normalisation_merges_case_and_whitespace_variants(frame):
    docs = frame(
        DOCS_SCHEMA, [(1, " Two\u00a0 Words\n"), (2, "two words"), (3, "twowords")]
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, normalise=fold_case_and_space).select("doc_id"),
        [(1,), (3,)],
    )


def test_handles_duplicate_rows_and_null_ids(frame):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c"), (2, "d")]
    expected = [
        (1, 1, 3, True),
        (1, 1, 3, False),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    assert_rows_equal(
        find_exact_duplicates(frame(DOCS_SCHEMA, rows)),
        expected + [(2, 2, 1, True)] * 2,
    )


def test_dedup_preserves_schema_and_values_with_colliding_columns(frame, no_broadcast):
    long_text = prose(1, 300_000)
    rows = with_colliding_columns(
        [(1, None), (2, ""), (3, long_text), (3, long_text), (4, long_text + "!")]
    )
    deduped_df = drop_exact_duplicates(docs := frame(COLLIDING_DOCS_SCHEMA, rows))
    assert deduped_df.dtypes == docs.dtypes and Counter(to_rows(deduped_df)) == Counter(
        rows[::2]
    )


def test_empty_input(frame):
    assert (
        find_exact_duplicates(frame(DOCS_SCHEMA, [])).collect()
        == drop_exact_duplicates(frame(DOCS_SCHEMA, [])).collect()
        == []
    )
