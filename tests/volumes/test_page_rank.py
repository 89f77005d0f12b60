"""PageRank converges in a few passes over the edges, even when the random walk mixes slowly."""

from unittest import mock

import numpy as np
import pytest

from cartlake.operators import graphs
from tests.support import make_df, collect_dicts


def test_slow_mixing_graph_converges_in_few_iterations(spark):
    weights = np.array([[99, 1], [3, 97]])
    edges = [(src, dst, int(weights[src, dst])) for src in range(2) for dst in range(2)]
    edges = make_df(spark, "source bigint, target bigint, weight bigint", edges)
    with mock.patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        ranked_nodes = collect_dicts(
            graphs.page_rank(spark.range(2), edges).orderBy("id")
        )
    expected = np.linalg.solve(np.eye(2) - 0.85 * weights.T / 100, np.full(2, 0.15 / 2))
    assert [node["score"] for node in ranked_nodes] == pytest.approx(expected, rel=1e-8)
    assert materialize_spy.call_count <= 10
