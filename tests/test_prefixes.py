"""Taking the first rows of each group, with slices small enough that limits fall inside, between and beyond them."""

import random

from farpoint.operators.joins import nth_values, number_rows


def test_nth_values_and_positions_of_uneven_groups(spark):
    rng = random.Random(2)
    # Arrival numbers are sparse, with a burst: most rows of group 1 lie in a short stretch.
    groups = {1: sorted(rng.sample(range(1000), 40) + rng.sample(range(5000, 5200), 150)), 2: [7], 3: list(range(-20, 0)), 4: [1, 2]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v long")
    for wanted in ({1: 1, 2: 1, 3: 20, 4: 3}, {1: 41, 2: 2, 3: 10, 4: 2}, {1: 190, 3: 1, 4: 1}):
        limits = spark.createDataFrame(list(wanted.items()), "g long, limit long")
        found = {r["g"]: r["nth"] for r in nth_values(rows, ["g"], "v", limits, rows_per_slice=10).collect()}
        assert found == {g: groups[g][n - 1] for g, n in wanted.items() if n <= len(groups[g])}
    numbered = {(r["g"], r["v"]): r["pos"] for r in number_rows(rows, ["g"], "v", rows_per_slice=10).collect()}
    assert numbered == {(g, v): i + 1 for g, values in groups.items() for i, v in enumerate(values)}
