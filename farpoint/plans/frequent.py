"""Frequent-item queries over ``item_arrivals`` and ``streams``.

A stream is usable when ``n_items >= 1``, ``0 < phi <= 1``, ``0 < epsilon < phi``
and ``0 < delta < 1``. Redelivered arrivals (equal ``seq``) count once; lines that
are not 64-bit integers are skipped. Every query works on the prefix: the first
``n_items`` items of each stream in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.draws import uniform_sql
from farpoint.operators import frequent as fq
from farpoint.sources.params import small_table, usable_streams
from farpoint.sources.tables import read_table

#: Independent runs per stream when measuring how often the samplers find each frequent item.
RECALL_RUNS = 100
#: Seeds of run r are these bases plus r, distinct from the default seeds.
RESERVOIR_RUN_SEED = 1000
STICKY_RUN_SEED = 2000


def stream_params(spark: SparkSession, root: str) -> DataFrame:
    """Usable streams, marked for broadcast when small."""
    return small_table(usable_streams(read_table(spark, root, "streams")))


def stream_items(spark: SparkSession, root: str, streams: DataFrame) -> DataFrame:
    """Typed items of usable streams, one per arrival: ``stream_id, seq, item``.

    Lines are parsed before redeliveries are dropped, so only integers are shuffled.
    """
    arrivals = read_table(spark, root, "item_arrivals").select("seq", "stream_id", "line").join(streams.select("stream_id"), "stream_id")
    return fq.typed_items(arrivals).select("stream_id", "seq", "item").distinct()


def _prefix(spark: SparkSession, root: str):
    """The prefix rows, persisted: every query reads them several times (counts,
    samples, totals). They depend on the data alone, so partitions lost with an
    executor are recomputed to the same rows."""
    streams = stream_params(spark, root)
    pre = fq.first_items(stream_items(spark, root, streams), streams).persist()
    return pre, streams


def stream_prefix(spark: SparkSession, root: str) -> DataFrame:
    """The first n items of each stream with their position."""
    streams = stream_params(spark, root)
    return fq.prefix(stream_items(spark, root, streams), streams).select("stream_id", "seq", "pos", "item")


def item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of every item of each prefix."""
    pre, _ = _prefix(spark, root)
    return fq.item_counts(pre)


def exact_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose share of the prefix is at least phi."""
    pre, streams = _prefix(spark, root)
    lab = fq.labelled_counts(fq.item_counts(pre), fq.totals(pre, streams))
    return lab.filter("frequent").select("stream_id", "item", "cnt", "share")


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """The ceil(1/phi) most frequent items of each prefix."""
    pre, streams = _prefix(spark, root)
    return fq.top_items(fq.item_counts(pre), streams)


def reservoir_sample(spark: SparkSession, root: str) -> DataFrame:
    """A uniform sample of ceil(1/phi) prefix positions per stream."""
    pre, streams = _prefix(spark, root)
    return fq.reservoir(pre, streams)


def _reservoir_estimates(pre: DataFrame, streams: DataFrame) -> DataFrame:
    sample = fq.reservoir(pre, streams).select("stream_id", "item").distinct()
    return fq.label(sample, fq.item_counts(pre), fq.totals(pre, streams))


def reservoir_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items of the reservoir sample, each marked right (+) or wrong (-)."""
    pre, streams = _prefix(spark, root)
    return _reservoir_estimates(pre, streams).select("stream_id", "item", "label")


def sticky_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sticky sampling: tracked items and their counts since admission."""
    pre, streams = _prefix(spark, root)
    return fq.sticky_table(pre, streams)


def _sticky_estimates(pre: DataFrame, streams: DataFrame) -> DataFrame:
    tot = fq.totals(pre, streams)
    found = fq.sticky_frequent(fq.sticky_table(pre, streams), tot)
    return fq.label(found.select("stream_id", "item", "est_cnt"), fq.item_counts(pre), tot)


def sticky_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Tracked items with est_cnt >= (phi - epsilon) * total, marked right or wrong."""
    pre, streams = _prefix(spark, root)
    return _sticky_estimates(pre, streams).select("stream_id", "item", "est_cnt", "label")


def sticky_estimate_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked item's estimated count against its true prefix count."""
    pre, streams = _prefix(spark, root)
    counts = fq.item_counts(pre).withColumnRenamed("cnt", "true_cnt")
    return fq.sticky_table(pre, streams).join(counts, ["stream_id", "item"]).select(
        "stream_id", "item", "est_cnt", "true_cnt", (F.col("true_cnt") - F.col("est_cnt")).alias("missed")
    )


def summary_rows(pre: DataFrame, streams: DataFrame) -> DataFrame:
    """Per stream and method: size of its structure and items it reports."""
    tot = fq.totals(pre, streams)
    counts = fq.labelled_counts(fq.item_counts(pre), tot)
    exact = counts.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("structure"), F.sum(F.col("frequent").cast("long")).alias("reported")
    )
    res = _reservoir_estimates(pre, streams).groupBy("stream_id").agg(F.count(F.lit(1)).alias("reported"))
    sticky = fq.sticky_table(pre, streams).groupBy("stream_id").agg(F.count(F.lit(1)).alias("structure"))
    sticky_rep = _sticky_estimates(pre, streams).groupBy("stream_id").agg(F.count(F.lit(1)).alias("reported"))
    base = tot.select("stream_id", fq.sample_size(F.col("phi")).alias("m"))
    zero = F.lit(0).cast("long")
    rows = [
        base.join(exact, "stream_id", "left").select(
            "stream_id", F.lit("exact").alias("method"), F.coalesce("structure", zero).alias("structure"), F.coalesce("reported", zero).alias("reported")
        ),
        base.join(res, "stream_id", "left").select(
            "stream_id", F.lit("reservoir").alias("method"), F.col("m").alias("structure"), F.coalesce("reported", zero).alias("reported")
        ),
        base.join(sticky, "stream_id", "left").join(sticky_rep, "stream_id", "left").select(
            "stream_id", F.lit("sticky").alias("method"), F.coalesce("structure", zero).alias("structure"), F.coalesce("reported", zero).alias("reported")
        ),
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).select(
        "stream_id", "method", F.col("structure").cast("long"), F.col("reported").cast("long")
    )


def frequent_items_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and method (exact, reservoir, sticky): structure size and items reported."""
    pre, streams = _prefix(spark, root)
    return summary_rows(pre, streams)


def sampler_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and sampler: reported, right, wrong and missed frequent items."""
    pre, streams = _prefix(spark, root)
    tot = fq.totals(pre, streams)
    truth = fq.labelled_counts(fq.item_counts(pre), tot).filter("frequent").groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("_truly")
    )
    out = []
    for method, est in (("reservoir", _reservoir_estimates(pre, streams)), ("sticky", _sticky_estimates(pre, streams))):
        agg = est.groupBy("stream_id").agg(
            F.count(F.lit(1)).alias("reported"), F.sum((F.col("label") == "+").cast("long")).alias("right")
        )
        out.append(
            tot.select("stream_id").join(agg, "stream_id", "left").join(truth, "stream_id", "left").select(
                "stream_id",
                F.lit(method).alias("method"),
                F.coalesce("reported", F.lit(0)).cast("long").alias("reported"),
                F.coalesce("right", F.lit(0)).cast("long").alias("right"),
                (F.coalesce("reported", F.lit(0)) - F.coalesce("right", F.lit(0))).cast("long").alias("wrong"),
                (F.coalesce("_truly", F.lit(0)) - F.coalesce("right", F.lit(0))).cast("long").alias("missed"),
            )
        )
    return out[0].unionByName(out[1])


def sampler_recall_by_seed(spark: SparkSession, root: str, runs: int = RECALL_RUNS) -> DataFrame:
    """Over independent runs, how often each sampler finds each truly frequent item.

    Every prefix row is drawn once per run (``runs`` seeds). Reservoir: the ``m``
    smallest draws per (stream, run). Sticky: an item's admission per run is its
    first occurrence with a draw below ``p``, and its estimate is the number of
    occurrences from there on, read off the occurrence index instead of a join of
    every occurrence with every run.
    """
    pre, streams = _prefix(spark, root)
    tot = fq.totals(pre, streams)
    truth = fq.labelled_counts(fq.item_counts(pre), tot).filter("frequent").select("stream_id", "item", "cnt")
    run_ids = spark.range(1, runs + 1).select(F.col("id").cast("int").alias("run"))
    per_run = pre.join(F.broadcast(run_ids), how="cross")

    sample = fq.reservoir(per_run, streams, seed=F.col("run") + RESERVOIR_RUN_SEED, keys=("run",), tot=tot)
    res_found = sample.select("stream_id", "run", "item").distinct().groupBy("stream_id", "item").agg(
        F.count(F.lit(1)).alias("found")
    )

    frequent_rows = pre.join(truth.select("stream_id", "item"), ["stream_id", "item"], "left_semi")
    adm = fq.sticky_admissions(
        frequent_rows.join(F.broadcast(run_ids), how="cross"), streams, seed=F.col("run") + STICKY_RUN_SEED, keys=("run",)
    )
    occ = fq.occurrence_index(frequent_rows).withColumnRenamed("seq", "adm")
    est = adm.join(occ, ["stream_id", "item", "adm"]).join(truth, ["stream_id", "item"]).withColumn(
        "est_cnt", F.col("cnt") - F.col("occ") + 1
    )
    stk_found = (
        est.join(tot.select("stream_id", "total", "phi", "epsilon"), "stream_id")
        .filter(F.col("est_cnt").cast("double") >= (F.col("phi") - F.col("epsilon")) * F.col("total").cast("double"))
        .groupBy("stream_id", "item")
        .agg(F.count(F.lit(1)).alias("found"))
    )
    out = []
    for method, found in (("reservoir", res_found), ("sticky", stk_found)):
        out.append(
            truth.join(found, ["stream_id", "item"], "left").select(
                "stream_id",
                F.lit(method).alias("method"),
                "item",
                F.lit(runs).cast("int").alias("runs"),
                F.coalesce("found", F.lit(0)).cast("int").alias("found"),
                (F.coalesce("found", F.lit(0)) / F.lit(float(runs))).alias("recall"),
            )
        )
    return out[0].unionByName(out[1])


SQL_PREFIX = f"""
st AS (
  SELECT * FROM streams
  WHERE coalesce(n_items >= 1, false) AND coalesce(isfinite(phi) AND phi > 0 AND phi <= 1, false)
    AND coalesce(isfinite(epsilon) AND epsilon > 0 AND epsilon < phi, false)
    AND coalesce(isfinite(delta) AND delta > 0 AND delta < 1, false)
),
arr AS (SELECT seq, any_value(stream_id) AS stream_id, any_value(line) AS line FROM item_arrivals GROUP BY seq),
it AS (
  SELECT seq, stream_id, TRY_CAST(t AS BIGINT) AS item FROM (
    SELECT seq, stream_id, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM arr
  ) x WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
pre AS (
  SELECT stream_id, seq, pos, item FROM (
    SELECT it.*, row_number() OVER (PARTITION BY it.stream_id ORDER BY seq) AS pos, st.n_items
    FROM it JOIN st USING (stream_id)
  ) t WHERE pos <= n_items
),
tot AS (
  SELECT st.*, CAST(coalesce(c.total, 0) AS BIGINT) AS total, CAST(ceil(1.0 / st.phi) AS BIGINT) AS m,
         least(1.0, ln(1.0 / st.delta) / st.epsilon / st.n_items) AS p
  FROM st LEFT JOIN (SELECT stream_id, count(*) AS total FROM pre GROUP BY ALL) c USING (stream_id)
),
cnt AS (
  SELECT c.stream_id, c.item, c.cnt, CAST(c.cnt AS DOUBLE) / CAST(t.total AS DOUBLE) AS share,
         CAST(c.cnt AS DOUBLE) / CAST(t.total AS DOUBLE) >= t.phi AS frequent
  FROM (SELECT stream_id, item, count(*) AS cnt FROM pre GROUP BY ALL) c JOIN tot t USING (stream_id)
),
res AS (
  SELECT stream_id, seq, item FROM (
    SELECT pre.*, t.m, row_number() OVER (PARTITION BY pre.stream_id ORDER BY {uniform_sql(fq.RESERVOIR_SEED, 'pre.seq')}, pre.seq) AS r
    FROM pre JOIN tot t USING (stream_id)
  ) x WHERE r <= m
),
resf AS (
  SELECT r.stream_id, r.item, CASE WHEN coalesce(c.frequent, false) THEN '+' ELSE '-' END AS label
  FROM (SELECT DISTINCT stream_id, item FROM res) r LEFT JOIN cnt c USING (stream_id, item)
),
adm AS (
  SELECT pre.stream_id, pre.item, min(pre.seq) AS adm FROM pre JOIN tot t USING (stream_id)
  WHERE {uniform_sql(fq.STICKY_SEED, 'pre.seq')} < t.p GROUP BY ALL
),
stk AS (
  SELECT a.stream_id, a.item, count(*) AS est_cnt FROM adm a JOIN pre p ON p.stream_id = a.stream_id AND p.item = a.item AND p.seq >= a.adm
  GROUP BY ALL
),
stkf AS (
  SELECT s.stream_id, s.item, s.est_cnt, CASE WHEN coalesce(c.frequent, false) THEN '+' ELSE '-' END AS label
  FROM stk s JOIN tot t USING (stream_id) LEFT JOIN cnt c USING (stream_id, item)
  WHERE CAST(s.est_cnt AS DOUBLE) >= (t.phi - t.epsilon) * CAST(t.total AS DOUBLE)
)"""

SQL_WITH_PREFIX = "WITH " + SQL_PREFIX.strip()
_W = SQL_WITH_PREFIX

STREAM_PREFIX_SQL = _W + "\nSELECT stream_id, seq, pos, item FROM pre"
ITEM_COUNTS_SQL = _W + "\nSELECT stream_id, item, cnt FROM cnt"
EXACT_FREQUENT_ITEMS_SQL = _W + "\nSELECT stream_id, item, cnt, share FROM cnt WHERE frequent"
TOP_ITEMS_SQL = _W + """
SELECT stream_id, CAST(rank AS INTEGER) AS rank, item, cnt FROM (
  SELECT c.*, t.m, row_number() OVER (PARTITION BY c.stream_id ORDER BY c.cnt DESC, c.item) AS rank
  FROM cnt c JOIN tot t USING (stream_id)
) x WHERE rank <= m"""
RESERVOIR_SAMPLE_SQL = _W + "\nSELECT stream_id, seq, item FROM res"
RESERVOIR_FREQUENT_ITEMS_SQL = _W + "\nSELECT stream_id, item, label FROM resf"
STICKY_SAMPLE_SQL = _W + "\nSELECT stream_id, item, est_cnt FROM stk"
STICKY_FREQUENT_ITEMS_SQL = _W + "\nSELECT stream_id, item, est_cnt, label FROM stkf"
STICKY_ESTIMATE_ERRORS_SQL = _W + """
SELECT s.stream_id, s.item, s.est_cnt, c.cnt AS true_cnt, c.cnt - s.est_cnt AS missed
FROM stk s JOIN cnt c USING (stream_id, item)"""
FREQUENT_ITEMS_SUMMARY_SQL = _W + """
SELECT t.stream_id, 'exact' AS method,
       CAST((SELECT count(*) FROM cnt c WHERE c.stream_id = t.stream_id) AS BIGINT) AS structure,
       CAST((SELECT count(*) FROM cnt c WHERE c.stream_id = t.stream_id AND c.frequent) AS BIGINT) AS reported
FROM tot t
UNION ALL
SELECT t.stream_id, 'reservoir', t.m, CAST((SELECT count(*) FROM resf r WHERE r.stream_id = t.stream_id) AS BIGINT) FROM tot t
UNION ALL
SELECT t.stream_id, 'sticky',
       CAST((SELECT count(*) FROM stk s WHERE s.stream_id = t.stream_id) AS BIGINT),
       CAST((SELECT count(*) FROM stkf s WHERE s.stream_id = t.stream_id) AS BIGINT)
FROM tot t"""
SAMPLER_ACCURACY_SQL = _W + """,
est AS (SELECT 'reservoir' AS method, stream_id, item, label FROM resf UNION ALL SELECT 'sticky', stream_id, item, label FROM stkf),
truly AS (SELECT stream_id, count(*) AS n FROM cnt WHERE frequent GROUP BY ALL),
agg AS (SELECT method, stream_id, count(*) AS reported, sum(CASE WHEN label = '+' THEN 1 ELSE 0 END) AS right_ FROM est GROUP BY ALL)
SELECT t.stream_id, m.method,
       CAST(coalesce(a.reported, 0) AS BIGINT) AS reported,
       CAST(coalesce(a.right_, 0) AS BIGINT) AS "right",
       CAST(coalesce(a.reported, 0) - coalesce(a.right_, 0) AS BIGINT) AS wrong,
       CAST(coalesce(tr.n, 0) - coalesce(a.right_, 0) AS BIGINT) AS missed
FROM tot t CROSS JOIN (VALUES ('reservoir'), ('sticky')) m(method)
LEFT JOIN agg a ON a.stream_id = t.stream_id AND a.method = m.method
LEFT JOIN truly tr ON tr.stream_id = t.stream_id"""
