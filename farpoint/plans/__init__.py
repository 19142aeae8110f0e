"""Whole queries and jobs over a folder of tables, each a function of (spark, root).

``root`` is the folder that holds ``<table>.parquet``. Each query returns a lazy
DataFrame; the jobs also write their tables under the session's checkpoint folder.
Each module keeps, beside its queries, SQL that states the same result naively
(all pairs, no grid) over the same tables; the tests compare the two.
"""
