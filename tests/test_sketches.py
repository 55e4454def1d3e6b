"""Bounded-error quantiles and distinct counts."""

from __future__ import annotations

import math
import random

from eventlake.operators import sketches


def _exact(values, p):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def test_quantiles_within_one_percent(spark):
    rnd = random.Random(7)
    # Values made up for the test: a heavy tail, negatives, zeros and a dense cluster.
    values = [rnd.lognormvariate(3, 2) for _ in range(3000)] + [-rnd.random() * 50 for _ in range(500)] + [0.0] * 50
    rows = [("a" if i % 3 else "b", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in sketches.quantiles(df, ["g"], "v", probs).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in rows if k == g]
        assert got[g]["count"] == len(vals)
        for name, p in probs.items():
            exact = _exact(vals, p)
            assert abs(got[g][name] - exact) <= 0.01 * abs(exact) + 1e-12, (g, name)


def test_top_n_per_group_equals_full_sort(spark):
    from pyspark.sql import functions as F

    from eventlake.operators.ranking import top_n_per_group

    rnd = random.Random(3)
    # Made-up groups: one holds most rows, ties in the score are broken by id.
    rows = [("hot" if i % 4 else f"g{i % 7}", rnd.randint(0, 20), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g STRING, score INT, id INT")
    got = top_n_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 5, F.col("id"), 16).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:5]
        expected.update({(g, rank + 1): r[2] for rank, r in enumerate(ordered)})
    assert {(r.g, r.rank): r.id for r in got} == expected
