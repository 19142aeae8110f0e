"""Sampler guarantees over many seeds: reservoir inclusion frequency and sticky recall."""

import math

from pyspark.sql import functions as F

from farpoint.operators import frequent as fq
from farpoint.plans import frequent
from farpoint.sources.params import small_table

RUNS = 200


def test_reservoir_includes_each_position_with_probability_m_over_n(spark):
    n, phi = 60, 0.2  # m = 5, so each position is kept with probability 1/12
    pre = spark.createDataFrame([(1, s, s % 7) for s in range(n)], "stream_id long, seq long, item long")
    streams = small_table(spark.createDataFrame([(1, n, phi, 0.1, 0.1)], "stream_id long, n_items long, phi double, epsilon double, delta double"))
    runs = spark.range(RUNS).select(F.col("id").cast("int").alias("run"))
    sample = fq.reservoir(pre.crossJoin(F.broadcast(runs)), streams, seed=F.col("run") + 5000, keys=("run",))
    per_run = {r["run"]: r["count"] for r in sample.groupBy("run").count().collect()}
    assert set(per_run.values()) == {5}
    freq = {r["seq"]: r["count"] / RUNS for r in sample.groupBy("seq").count().collect()}
    p = 5 / n
    sigma = math.sqrt(p * (1 - p) / RUNS)
    assert all(abs(freq.get(s, 0.0) - p) <= 4.5 * sigma for s in range(n))


def test_recall_by_seed_meets_the_samplers_guarantees(spark, sf0001):
    got = frequent.sampler_recall_by_seed(spark, sf0001, runs=40).collect()
    assert got, "every stream has truly frequent items"
    assert all(r.runs == 40 and 0 <= r.found <= 40 and r.recall == r.found / 40 for r in got)
    streams = {r.stream_id: r for r in frequent.stream_params(spark, sf0001).collect()}
    for r in got:
        if r.method == "sticky":
            delta = streams[r.stream_id].delta
            assert r.recall >= 1 - delta - 4 * math.sqrt(delta * (1 - delta) / 40)
