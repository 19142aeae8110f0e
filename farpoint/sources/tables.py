"""Explicit schemas and readers for the point and item-stream tables.

Every table lives as ``<root>/<name>.parquet``. Schemas are given, never inferred,
so a batch read and a streaming read of the same table agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "point_sets": T.StructType([
        T.StructField("dataset_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("dist_d", T.DoubleType()),
        T.StructField("min_neighbors", T.IntegerType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("centers_k", T.IntegerType()),
        T.StructField("partitions_l", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("load_batch", T.IntegerType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "point_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "streams": T.StructType([
        T.StructField("stream_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("phi", T.DoubleType()),
        T.StructField("epsilon", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("opened_at", T.TimestampNTZType()),
    ]),
    "item_arrivals": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("stream_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: The unique row id of each table, used to spread small scans evenly.
ROW_KEYS = {"point_sets": "dataset_id", "points": "point_id", "point_lines": "line_id", "streams": "stream_id", "item_arrivals": "seq"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its explicit schema.

    A scan yields one task per file split; a large table has many and is left
    as scanned. A table stored as fewer splits than the cluster has cores (one
    small file) is hash-spread on its row id, so the work after the scan runs in
    parallel.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    cores = spark.sparkContext.defaultParallelism
    if name in ("points", "point_lines", "item_arrivals") and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores, ROW_KEYS[name])
    return df


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file on the file system that it names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(at) and fs.getFileStatus(at).isFile()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table with its explicit schema.

    A table may be a single parquet file or a folder of them. The file source
    needs a folder or a glob, so a single file is addressed by a glob that only
    it matches; new files that land in a folder are picked up in arrival order.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
