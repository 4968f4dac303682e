"""Connected components of chains, stars and random graphs."""

import numpy as np
import pytest

from sparkwright.llm import components as module
from sparkwright.llm.components import components, local_roots


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_take_few_rounds(spark, monkeypatch, shape):
    n = 10_000
    place = np.arange(n - 1)
    a, b = {"chain": (place, place + 1), "star": (place * 0, place + 1), "random": np.random.default_rng(1).integers(0, n, (2, n // 2))}[shape]
    rounds, stored = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    edges = spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a long, b long")
    found = {r.node: r.root for r in components(edges).collect()}
    assert rounds.count("nearest") <= 20
    want = local_roots(a, b, n)
    in_edges = sorted({*a[a != b].tolist(), *b[a != b].tolist()})
    assert sorted(found) == in_edges
    # Equal roots exactly where the plain search finds one component.
    assert len({(found[i], want[i]) for i in in_edges}) == len(set(found.values())) == len({want[i] for i in in_edges})
