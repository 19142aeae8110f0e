"""Running grid counts over points read as a stream.

Cell counts are a Structured Streaming aggregation (state in the checkpoint's
state store); each micro-batch's changed cells are written as
``cells/epoch=e``. The approximate-outlier job then rebuilds the grid classes
from the current cell counts after every micro-batch and publishes the per
data set sure and uncertain counts as ``approx/epoch=e``. Counts depend only on
which points arrived, so the final result is the same however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.geometry import usable_xy
from farpoint.operators import grid
from farpoint.plans import outliers as batch
from farpoint.plans.common import point_params
from farpoint.session import work_dir
from farpoint.sources.tables import stream_table
from farpoint.streaming.runner import commit, committed_epochs, run_to_end

_CELL_SCHEMA = "dataset_id long, i long, j long, size long"


def _cell_count_stream(spark: SparkSession, root: str, params: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    pts = stream_table(spark, root, "points", max_files_per_trigger)
    usable = pts.filter(usable_xy(F.col("x"), F.col("y"))).select("point_id", "dataset_id", "x", "y")
    cells = grid.assign_cells(usable, params)
    return cells.groupBy("dataset_id", "i", "j").agg(F.count(F.lit(1)).alias("size"))


def current_cells(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Latest count of every cell over the committed epochs (up to ``upto``)."""
    epochs = [e for e in committed_epochs(spark, out) if upto is None or e <= upto]
    if not epochs:
        return spark.createDataFrame([], _CELL_SCHEMA)
    changes = spark.read.parquet(*[f"{out}/cells/epoch={e}" for e in epochs])
    return changes.groupBy("dataset_id", "i", "j").agg(F.max("size").cast("long").alias("size"))


def streaming_cell_counts(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running points per grid cell per data set; returns the counts after the last micro-batch."""
    out = out or work_dir(spark, "streaming-cells")
    params = point_params(spark, root)

    def handle(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/cells/epoch={epoch}")
        commit(spark, out, epoch)

    run_to_end(_cell_count_stream(spark, root, params, max_files_per_trigger), handle, f"{out}/_checkpoint", "update")
    return current_cells(spark, out)


def streaming_approx_outliers(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sure and uncertain point counts per data set, republished after each micro-batch."""
    out = out or work_dir(spark, "streaming-approx")
    params = point_params(spark, root)

    def handle(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/cells/epoch={epoch}")
        snapshot = current_cells(spark, out, upto=epoch - 1).unionByName(spark.read.parquet(f"{out}/cells/epoch={epoch}"))
        snapshot = snapshot.groupBy("dataset_id", "i", "j").agg(F.max("size").alias("size"))
        classes = grid.classify_cells(grid.cell_neighborhoods(snapshot), params)
        grid.approx_outlier_counts(classes).write.mode("overwrite").parquet(f"{out}/approx/epoch={epoch}")
        commit(spark, out, epoch)

    run_to_end(_cell_count_stream(spark, root, params, max_files_per_trigger), handle, f"{out}/_checkpoint", "update")
    epochs = committed_epochs(spark, out)
    if not epochs:
        return spark.createDataFrame([], "dataset_id long, sure long, uncertain long")
    return spark.read.parquet(f"{out}/approx/epoch={epochs[-1]}")


STREAMING_CELL_COUNTS_SQL = batch.CELL_COUNTS_SQL
STREAMING_APPROX_OUTLIERS_SQL = batch.APPROX_OUTLIERS_SQL
