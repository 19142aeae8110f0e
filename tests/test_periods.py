"""Hours and windows of streams that come in pieces, out of order, and with a stop in between."""

import pyarrow.parquet as pq
import pytest

from farpoint.streaming import items, periods
from oracle import diff, duck
from test_streaming import _same, _shuffled


@pytest.fixture(scope="module")
def pieces(spark, odd, tmp_path_factory):
    """A shuffled copy of the odd arrivals in three files, the last of which comes after a first run of both jobs."""
    dest = str(tmp_path_factory.mktemp("periods"))
    for parts in ((0, 1), (2,)):
        _shuffled(odd, dest, 5, parts)
        hours = periods.hourly_frequent_items(spark, dest, out=f"{dest}/hours", max_files_per_trigger=1)
        windows = periods.stream_window_frequent_items(spark, dest, out=f"{dest}/windows", max_files_per_trigger=1)
    return hours, windows


def test_hours_are_corrected_by_late_lines(pieces, odd):
    assert diff(pieces[0], duck(odd), periods.HOURLY_FREQUENT_ITEMS_SQL) == []


def test_windows_do_not_depend_on_the_pieces(spark, pieces, odd):
    _same(pieces[1], periods.stream_window_frequent_items(spark, odd))


def test_windows_are_streams_of_their_own(spark, sf0001):
    got = periods.stream_window_frequent_items(spark, sf0001).persist()
    _same(got.filter("window_no = 0").drop("window_no", "cnt"), items.frequent_items_stream_job(spark, sf0001))

    rows = items.ingest_item_stream(spark, sf0001).toPandas().sort_values("seq")
    want = set()
    for s in pq.read_table(f"{sf0001}/streams.parquet").to_pylist():
        sent = rows[rows.stream_id == s["stream_id"]]["item"].tolist()
        for w in range(0, len(sent), s["n_items"]):
            window = sent[w : w + s["n_items"]]
            want |= {(s["stream_id"], w // s["n_items"], i, window.count(i)) for i in set(window) if window.count(i) / len(window) >= s["phi"]}
    exact = {(r.stream_id, r.window_no, r.item, r.cnt) for r in got.filter("method = 'exact'").collect()}
    assert exact == want and max(r[1] for r in want) > 0
    assert all((r.label == "+") == ((r.stream_id, r.window_no, r["item"], r.cnt) in want) for r in got.collect())
