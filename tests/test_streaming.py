"""Streams cut into several files and restarted give the batch results."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from farpoint.operators import frequent as fq
from farpoint.plans import frequent
from farpoint.streaming import cells as streaming_cells
from farpoint.streaming import items as streaming_items
from oracle import rows_of


def _split(src_root: str, table: str, order: str, parts: int, dest: str, copy_tables=("streams", "point_sets"), only=None):
    """Writes ``table`` as several files in ``order`` (increasing modification times) under ``dest/<table>.parquet/``.

    ``only`` limits which parts are written now, so later parts can land afterwards.
    """
    data = pq.read_table(f"{src_root}/{table}.parquet").sort_by(order)
    folder = f"{dest}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = data.num_rows
    paths = []
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    for t in copy_tables:
        if os.path.exists(f"{dest}/{t}.parquet"):
            continue
        pq.write_table(pq.read_table(f"{src_root}/{t}.parquet"), f"{dest}/{t}.parquet")
    return paths


def _same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


@pytest.mark.parametrize("name,batch_fn", [
    ("streaming_item_counts", frequent.item_counts),
    ("streaming_reservoir", frequent.reservoir_sample),
    ("streaming_sticky", frequent.sticky_sample),
])
def test_stream_in_files_equals_batch(spark, sf0001, name, batch_fn):
    dest = tempfile.mkdtemp(prefix="stream-split-")
    _split(sf0001, "item_arrivals", "seq", 4, dest)
    got = getattr(streaming_items, name)(spark, dest, out=f"{dest}/out", max_files_per_trigger=1)
    _same(got, batch_fn(spark, sf0001))


def test_restart_resumes_without_double_counting(spark, sf0001):
    dest = tempfile.mkdtemp(prefix="stream-restart-")
    _split(sf0001, "item_arrivals", "seq", 4, dest, only={0, 1})
    out = f"{dest}/out"
    streaming_items.streaming_item_counts(spark, dest, out=out, max_files_per_trigger=1)
    _split(sf0001, "item_arrivals", "seq", 4, dest, only={2, 3})
    got = streaming_items.streaming_item_counts(spark, dest, out=out, max_files_per_trigger=1)
    _same(got, frequent.item_counts(spark, sf0001))


def test_ingest_lands_each_arrival_once(spark, sf0001):
    dest = tempfile.mkdtemp(prefix="stream-ingest-")
    _split(sf0001, "item_arrivals", "seq", 3, dest)
    got = streaming_items.ingest_item_stream(spark, dest, out=f"{dest}/out", max_files_per_trigger=1)
    assert got.count() == got.select("seq").distinct().count()
    batch = streaming_items.ingest_item_stream(spark, sf0001, out=f"{dest}/out-single")
    _same(got, batch)


def test_cell_counts_stream_equals_batch(spark, sf0001):
    from farpoint.plans import outliers

    dest = tempfile.mkdtemp(prefix="stream-cells-")
    _split(sf0001, "points", "loaded_at", 3, dest)
    got = streaming_cells.streaming_cell_counts(spark, dest, out=f"{dest}/out", max_files_per_trigger=1)
    _same(got, outliers.cell_counts(spark, sf0001))
    approx = streaming_cells.streaming_approx_outliers(spark, dest, out=f"{dest}/out2", max_files_per_trigger=1)
    _same(approx, outliers.approx_outliers(spark, sf0001))


def _shuffled(root: str, dest: str, seed: int | None, parts) -> None:
    """Writes some thirds of ``item_arrivals``, as stored or shuffled, so later files hold earlier arrivals too."""
    data = pq.read_table(f"{root}/item_arrivals.parquet")
    if seed is not None:
        data = data.take(np.random.default_rng(seed).permutation(data.num_rows))
    os.makedirs(f"{dest}/item_arrivals.parquet", exist_ok=True)
    for i in parts:
        path = f"{dest}/item_arrivals.parquet/part-{i}.parquet"
        pq.write_table(data.slice(i * data.num_rows // 3, (i + 1) * data.num_rows // 3 - i * data.num_rows // 3), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    if not os.path.exists(f"{dest}/streams.parquet"):
        pq.write_table(pq.read_table(f"{root}/streams.parquet"), f"{dest}/streams.parquet")


@pytest.mark.parametrize("seed", [None, 5])
def test_no_arrival_is_lost_in_any_order(spark, odd, seed):
    """Three files out of ``seq`` order, with a stop after the second, give the batch results."""
    dest = tempfile.mkdtemp(prefix="stream-order-")
    for parts in ((0, 1), (2,)):
        _shuffled(odd, dest, seed, parts)
        landed = streaming_items.ingest_item_stream(spark, dest, out=f"{dest}/landed", max_files_per_trigger=1)
        counts = streaming_items.streaming_item_counts(spark, dest, out=f"{dest}/state", max_files_per_trigger=1)
    once = pq.read_table(f"{odd}/item_arrivals.parquet").to_pandas().drop_duplicates("seq")
    batch = fq.typed_items(fq.arrivals_once(spark.read.parquet(f"{odd}/item_arrivals.parquet")))
    assert landed.count() == landed.select("seq").distinct().count() == batch.count() <= len(once)
    _same(counts, frequent.item_counts(spark, odd))
    _same(streaming_items.streaming_reservoir(spark, dest, out=f"{dest}/state"), frequent.reservoir_sample(spark, odd))
    _same(streaming_items.streaming_sticky(spark, dest, out=f"{dest}/state"), frequent.sticky_sample(spark, odd))


def test_landed_ids_are_bigint(spark, sf0001):
    from farpoint.plans import quality

    assert dict(quality.ingest_point_files(spark, sf0001).dtypes)["dataset_id"] == "bigint"


def test_long_prefixes_are_merged_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming_items, "TASK_ROWS", 50)
    streams = spark.createDataFrame([(1, 700)], "stream_id long, n_items long")
    arrivals = spark.range(1000).selectExpr("id AS seq", "1L AS stream_id", "0L AS batch_id", "cast(id % 9 AS string) AS line")
    streaming_items.PrefixState(spark, str(tmp_path), streams)(arrivals, 0)
    held = streaming_items.final_prefix(spark, str(tmp_path))
    assert sorted(r.seq for r in held.collect()) == list(range(700))
    assert len(held.inputFiles()) > 15
