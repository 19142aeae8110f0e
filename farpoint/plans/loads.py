"""Loading raw point files as they arrive: every file once, with ids that never change.

Each load has a folder of its own under the target: its points, its rejected lines and, written
last, a record of its files. A load counts once that record is whole, so one that was stopped
leaves nothing behind for readers, and its files are loaded again. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.plans.quality import accepted_points, parsed_point_lines, quarantined_lines
from farpoint.session import saved, work_dir
from farpoint.sources.params import small_table
from farpoint.sources.tables import read_table
from farpoint.sources.text import line_ids
from farpoint.streaming.runner import fs_list

#: The points layout, with the file and line that a point came from.
POINTS = (
    "point_id long, dataset_id long, x double, y double, load_batch int, observed_at timestamp_ntz, loaded_at timestamp_ntz, "
    "file_name string, line_no long"
)
REJECTED = "line_id long, dataset_id long, file_name string, line_no long, line string, reason string"
FILES = "dataset_id long, file_name string, lines long, load_batch int"

#: Ids are compared for overlaps in ranges of this many bits.
_RANGE_BITS = 40


def _finished_loads(spark: SparkSession, target: str) -> list[str]:
    """Folders of the loads whose record of files is whole."""
    return [f"{target}/{name}" for name in sorted(fs_list(spark, target)) if "_SUCCESS" in fs_list(spark, f"{target}/{name}/files")]


def _read(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    loads = _finished_loads(spark, target)
    return spark.read.schema(schema).parquet(*[f"{load}/{name}" for load in loads]) if loads else spark.createDataFrame([], schema)


def loaded_points(spark: SparkSession, target: str) -> DataFrame:
    """All points loaded into ``target`` so far."""
    return _read(spark, target, "points", POINTS)


def rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    """All lines that were no points, as they came, with the reason."""
    return _read(spark, target, "rejected_lines", REJECTED)


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The files loaded into ``target`` so far, with their number of lines."""
    return _read(spark, target, "files", FILES)


def overlapping_files(files: DataFrame) -> DataFrame:
    """Files that would share ids with another: ``dataset_id, file_name``.

    A file's ids lie in one run that starts at a hash of its name. Runs are sorted within ranges
    of ids, and one that crosses a border is looked at on both sides.
    """
    first, last = line_ids(F.col("dataset_id"), F.col("file_name"), F.lit(1)), line_ids(F.col("dataset_id"), F.col("file_name"), F.col("lines"))
    runs = files.select("dataset_id", "file_name", first.alias("first"), last.alias("last"))
    runs = runs.withColumn("range", F.explode(F.sequence(F.shiftright("first", _RANGE_BITS), F.shiftright("last", _RANGE_BITS))))
    before = F.lag("last").over(Window.partitionBy("range").orderBy("first", "last"))
    return runs.withColumn("before", before).filter(F.col("before") >= F.col("first")).select("dataset_id", "file_name").distinct()


def load_point_files(lines: DataFrame, target: str) -> int:
    """Loads the files in ``lines`` that ``target`` does not have yet, and returns how many they were.

    ``lines`` has ``dataset_id, file_name, line_no, line``; a file is what shares the first two.
    A file that was loaded before is left alone, even if it has changed since. A point's id
    follows from its data set, file name and line number. Should two files' ids overlap, which
    takes an accident of hashing, nothing is loaded and the error names a file to rename.
    """
    spark, known = lines.sparkSession, loaded_files(lines.sparkSession, target)
    batch = len(_finished_loads(spark, target))
    load = f"{target}/{batch:06d}-{uuid.uuid4().hex[:12]}"
    sizes = lines.groupBy("dataset_id", "file_name").agg(F.max("line_no").alias("lines"))
    new = saved(sizes.join(known, ["dataset_id", "file_name"], "left_anti").withColumn("load_batch", F.lit(batch)), f"{load}/new_files")
    count = new.count()
    if not count:
        return 0
    clash = overlapping_files(known.unionByName(new)).first()
    if clash:
        raise ValueError(f"point ids of file {clash.file_name!r} of data set {clash.dataset_id} overlap with another file's: rename it")
    wanted = lines.join(small_table(new.select("dataset_id", "file_name")), ["dataset_id", "file_name"], "left_semi")
    parsed = parsed_point_lines(wanted.withColumn("line_id", line_ids(F.col("dataset_id"), F.col("file_name"), F.col("line_no"))))
    points = accepted_points(parsed).select(
        "point_id", "dataset_id", "x", "y", F.lit(batch).alias("load_batch"), F.lit(None).cast("timestamp_ntz").alias("observed_at"),
        F.localtimestamp().alias("loaded_at"), "file_name", "line_no",
    )
    points.write.parquet(f"{load}/points")
    quarantined_lines(parsed).write.parquet(f"{load}/rejected_lines")
    new.write.parquet(f"{load}/files")
    return count


def incremental_point_file_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the raw files of ``point_lines`` that ``out`` does not have yet; returns all points loaded so far."""
    out = out or work_dir(spark, "point-files")
    load_point_files(read_table(spark, root, "point_lines"), out)
    return loaded_points(spark, out).select("point_id", "dataset_id", "file_name", "line_no", "x", "y")

