"""Running a streaming query to completion and reading per-epoch state folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def fs_list(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system (empty when missing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_epochs(spark: SparkSession, out: str) -> list[int]:
    """Epochs whose outputs were all written (their commit marker exists), ascending."""
    names = fs_list(spark, f"{out}/_commits")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("epoch="))


def commit(spark: SparkSession, out: str, epoch: int) -> None:
    """Marks an epoch's outputs as complete."""
    spark.createDataFrame([(epoch,)], "epoch long").write.mode("overwrite").parquet(f"{out}/_commits/epoch={epoch}")


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    timeout_s: float | None = None,
) -> None:
    """Processes everything available now through ``foreachBatch``, then stops.

    The checkpoint keeps source offsets and operator state, so running again
    with the same folder resumes where the last run stopped.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
