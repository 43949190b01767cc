"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from reelstats.catalog import QUERIES
from reelstats.operators.graph import rating_graph
from reelstats.plans import inputs

CORE_QUERIES = [
    "movie_rating_stats",
    "genre_rating_stats",
    "ratings_by_gender",
    "ratings_by_age_group",
]
OTHER_QUERIES = [
    *(
        "age_report",
        "report_coverage",
        "genre_audience_cube",
        "movie_rating_distribution",
    ),
    *(
        "genre_pair_stats",
        "rating_bursts",
        "rater_cohort_retention",
        "top_movies_per_genre",
    ),
    *("weighted_movie_ranking", "approx_audience_overlap", "unseen_segment_picks"),
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, awkward, explain):
    return lambda name, mode="simple": explain(
        QUERIES[name](spark, awkward.folder), mode
    )


@pytest.mark.parametrize("name", CORE_QUERIES + OTHER_QUERIES)
def test_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    plan_of, no_broadcast, name
):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan_of(name)
    )


def test_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("movie_rating_stats", "formatted")
    assert "ReadSchema: struct<movie_id:string,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:string,title:string>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in plan


@pytest.mark.parametrize(
    "name, shuffles", [("movie_rating_stats", 2), ("genre_rating_stats", 3)]
)
def test_join_reuses_aggregation_partitioning(plan_of, no_broadcast, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


def test_small_dimensions_are_broadcast(plan_of):
    assert "SortMergeJoin" not in plan_of("ratings_by_gender")


def test_hot_user_key_is_salted_when_users_cannot_be_broadcast(plan_of, no_broadcast):
    assert re.search(
        r"hashpartitioning\(user_id#\d+, _salt", plan_of("ratings_by_gender")
    )


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_movies_per_segment"))
    assert "TakeOrderedAndProject" in plan_of("top_rated_movie")


def test_each_line_is_split_once(plan_of):
    assert plan_of("project_fields").count("split(") == 1


def test_large_graph_aggregation_does_not_shuffle_edges(awkward, explain, no_broadcast):
    with rating_graph(inputs.rating_links(awkward.ratings)) as graph:
        plan = explain(graph.to_users(graph.movies.select("movie"), {"*": "count"}))
    join_to_edge_scan = plan[plan.index("Join") : plan.index("InMemoryTableScan")]
    assert "_salt" in join_to_edge_scan and "Exchange" not in join_to_edge_scan
