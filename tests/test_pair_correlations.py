"""Correlations over pairwise complete rows, against numpy pair by pair."""

import numpy as np

from shelfcast.operators.diagnostics import pair_correlations


def test_every_pair_uses_its_own_complete_rows(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(4_000, 5)) + [0, 1e6, -50, 3, 0]
    values[:, 3] = 0.3 * values[:, 0] + values[:, 3]
    values[rng.random(values.shape) < 0.2] = np.nan
    values[:, 4] = 0.1  # constant
    names = ["a", "b", "c", "d", "e"]
    rows = [[None if np.isnan(v) else float(v) for v in row] + [None, 1.0 if k == 0 else None] for k, row in enumerate(values)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in [*names, "empty", "once"])).repartition(7)
    found = {(r.feature_a, r.feature_b): r.r for r in pair_correlations(table, [*names, "empty", "once"]).collect()}
    for i in range(4):
        for j in range(i + 1, 4):
            both = ~np.isnan(values[:, i]) & ~np.isnan(values[:, j])
            assert abs(found[names[i], names[j]] - np.corrcoef(values[both, i], values[both, j])[0, 1]) < 1e-9
    assert all(found.get(pair) is None for pair in found if {"e", "empty", "once"} & set(pair))
    assert pair_correlations(table.limit(0), names).count() == 0
    assert pair_correlations(table, ["a"]).count() == pair_correlations(table, []).count() == 0
