"""Test connected components and the k-core against brute-force implementations."""

from collections import Counter
from functools import partial
from unittest.mock import Mock

import pytest

from reelstats.operators import peeling
from reelstats.plans import inputs, network
from tests.comparing import assert_rows_equal, to_rows


@pytest.fixture(params=["sample", "chain"])
def ratings(request, frame):
    if request.param == "sample":
        return request.getfixturevalue("sample").ratings
    request.getfixturevalue("no_broadcast")
    core = [(str(user), str(movie)) for user in range(5) for movie in range(5)]
    # Every chain node but the last has degree exactly five, so peeling cascades from that end.
    chain = [(f"u{n}", f"m{n + step}") for n in range(6) for step in (0, 1)]
    chain += [(f"u{n}", str(movie)) for n in range(6) for movie in range(3)]
    chain += [(str(user), f"m{n}") for n in range(7) for user in range(3)] + [
        ("3", "m0")
    ]
    disconnected = [
        ("m0", "10"),
        ("m0", "9"),
        ("", ""),
        (None, "9"),
        (None, "0"),
        ("0", None),
    ]
    return frame("ratings", core * 2 + chain + disconnected)


def test_components(ratings):
    edges = set(to_rows(inputs.rating_links(ratings)))
    movie_labels = {movie: movie for _, movie in edges}
    user_labels = {}
    previous = None
    while previous != (movie_labels, user_labels):
        previous = dict(movie_labels), dict(user_labels)
        for user, movie in edges:
            user_labels[user] = movie_labels[movie] = min(
                movie_labels[movie], user_labels.get(user, movie)
            )
    n_movies = Counter(movie_labels.values())
    n_users = Counter(user_labels.values())
    assert len(n_movies) > 2
    assert_rows_equal(
        network.rating_graph_components(ratings),
        [
            (movie, label, n_movies[label], n_users[label])
            for movie, label in movie_labels.items()
        ],
    )


def test_dense_core(ratings):
    edges, previous = set(to_rows(inputs.rating_links(ratings))), None
    while edges != previous:
        user_degrees, movie_degrees = (Counter(endpoints) for endpoints in zip(*edges))
        previous, edges = edges, {
            (u, m) for u, m in edges if min(user_degrees[u], movie_degrees[m]) >= 5
        }
    expected = [("user", *node_degree) for node_degree in user_degrees.items()]
    expected += [("movie", *node_degree) for node_degree in movie_degrees.items()]
    assert_rows_equal(network.dense_rating_core(ratings), expected)


@pytest.mark.parametrize(
    "slice_nodes, length", [(100_000, 5000), (3000, 5000), (30, 30)]
)
def test_long_peeling_cascade_converges_in_few_iterations(
    frame, monkeypatch, slice_nodes, length
):
    cascade_spy = Mock(wraps=peeling._follow_cascades)
    monkeypatch.setattr(peeling, "_follow_cascades", cascade_spy)
    monkeypatch.setattr(network, "peel", partial(peeling.peel, slice_nodes=slice_nodes))
    open_band = [(f"u{n}", f"m{n + step}") for n in range(length) for step in range(5)]
    cyclic_band = [
        (str(n), str((n + step) % 40)) for n in range(40) for step in range(5)
    ]
    hubs = [(f"v{n}", str(movie)) for n in range(length) for movie in range(3)]
    hubs += [(str(user), f"w{n}") for n in range(length + 1) for user in range(3)]
    chain = [(f"v{n}", f"w{n + step}") for n in range(length) for step in (0, 1)]
    core = network.dense_rating_core(
        frame("ratings", open_band + cyclic_band + hubs + chain)
    )
    assert_rows_equal(
        core, [(kind, str(n), 5) for kind in ("user", "movie") for n in range(40)]
    )
    assert cascade_spy.call_count <= 8
