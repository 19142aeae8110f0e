"""farpoint: distance-based outliers, k-center clustering and frequent items on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), table readers (``sources``), whole queries and jobs over
a folder of tables (``plans``) and Structured Streaming jobs (``streaming``).
"""

from farpoint.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
