"""Raw point files loaded one after the other, in any order, twice, and after a stop."""

import pytest
from pyspark.sql import functions as F

from farpoint.plans import loads
from farpoint.plans.quality import INGEST_POINT_FILES_SQL, REJECTED_POINT_LINES_SQL, ingest_point_lines
from farpoint.sources.tables import read_table
from farpoint.sources.text import read_point_text
from oracle import diff, duck


def content(spark, target):
    points = sorted(tuple(r) for r in loads.loaded_points(spark, target).drop("load_batch", "loaded_at").collect())
    return points, sorted(tuple(r) for r in loads.rejected_lines(spark, target).collect()), sorted(r.file_name for r in loads.loaded_files(spark, target).collect())


def test_order_and_repeats_do_not_matter(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "point_lines").cache()
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    assert loads.load_point_files(lines, f"{tmp_path}/all") == len(files)
    want = content(spark, f"{tmp_path}/all")
    for name in files[::-1]:
        assert loads.load_point_files(lines.filter(F.col("file_name") == name), f"{tmp_path}/each") == 1
    assert loads.load_point_files(lines, f"{tmp_path}/each") == 0
    assert content(spark, f"{tmp_path}/each") == want
    lines.unpersist()


def test_a_stopped_load_is_done_again(spark, sf0001, tmp_path, monkeypatch):
    lines = read_table(spark, sf0001, "point_lines")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(loads, "quarantined_lines", stop)
        with pytest.raises(RuntimeError):
            loads.load_point_files(lines, f"{tmp_path}/t")
    assert loads.loaded_points(spark, f"{tmp_path}/t").count() == 0
    assert loads.load_point_files(lines, f"{tmp_path}/t") > 0
    points = loads.loaded_points(spark, f"{tmp_path}/t")
    assert points.count() == points.select("point_id").distinct().count()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_points_and_rejected_lines_equal_sql(spark, request, tmp_path, tables):
    root = request.getfixturevalue(tables)
    got = loads.incremental_point_file_load(spark, root, str(tmp_path))
    assert not diff(got.drop("point_id"), duck(root), f"SELECT * EXCLUDE (point_id) FROM ({INGEST_POINT_FILES_SQL}) t")
    assert not diff(loads.rejected_lines(spark, str(tmp_path)).drop("line_id"), duck(root), f"SELECT * EXCLUDE (line_id) FROM ({REJECTED_POINT_LINES_SQL}) t")


def test_files_whose_ids_overlap_are_found(spark, monkeypatch):
    files = spark.createDataFrame([(1, f"f{i}", 10, 0) for i in range(50)], loads.FILES)
    assert loads.overlapping_files(files).count() == 0
    start = {f"f{i}": (1 << 40) - 5 + 10 * i for i in range(50)} | {"f7": (1 << 40) + 61}
    names = F.create_map(*[F.lit(v) for pair in start.items() for v in pair])
    monkeypatch.setattr(loads, "line_ids", lambda _, name, n: names[name] + n)
    assert {r.file_name for r in loads.overlapping_files(files).collect()} == {"f7"}


def test_text_files_added_later_keep_the_others(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "b.csv").write_text("1,2\n3,4\n")
    first = {r.line: r.line_id for r in read_point_text(spark, f"{tmp_path}/in", 5).collect()}
    (tmp_path / "in" / "a.csv").write_text("5,6\n")
    later = {r.line: r.line_id for r in read_point_text(spark, f"{tmp_path}/in", 5).collect()}
    assert len(later) == 3 and first.items() <= later.items()
    for name in "ba":
        path, _ = ingest_point_lines(read_point_text(spark, f"{tmp_path}/in/{name}.csv", 5), f"{tmp_path}/out")
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1.0, 3.0, 5.0]
