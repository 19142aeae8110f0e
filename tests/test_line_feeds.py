"""Frequent items of feeds of bare lines, cut in any way and stopped in between."""

import os
import random
from collections import Counter

import pytest

from farpoint.streaming.lines import ARRIVALS, REJECTED, feed_frequent_items_job
from farpoint.streaming.items import read_epochs, streaming_item_counts

PARAMS = "stream_id long, n_items long, phi double, epsilon double, delta double"


def made_up_feeds():
    """Lines of three made-up streams: items, padded items, and lines that are none."""
    draw = random.Random(4)
    lines = ["7", " 7 ", "+7", "x", "", "12.0", "-3", "0012", "9" * 25]
    return {s: [draw.choice(lines + [str(draw.randint(0, 40))] * 9) for _ in range(n)] for s, n in ((1, 900), (2, 400), (30, 120))}


def write(folder, feeds, parts, only):
    for stream, lines in feeds.items():
        (folder / f"stream_id={stream}").mkdir(parents=True, exist_ok=True)
        size = -(-len(lines) // parts)
        for i in only:
            path = folder / f"stream_id={stream}" / f"part-{i:05d}.txt"
            path.write_text("".join(f"{x}\n" for x in lines[i * size : (i + 1) * size]))
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def items(lines):
    kept = [x.strip(" \t") for x in lines]
    return [int(x) for x in kept if x.lstrip("+-").isdigit() and len(x) < 19]


@pytest.mark.parametrize("parts,stops,files", [(1, [1], None), (5, [2, 5], 3), (8, [1, 4, 8], None)])
def test_feeds_equal_plain_counts_however_they_are_cut(spark, tmp_path, parts, stops, files):
    feeds, done = made_up_feeds(), 0
    params = {1: 500, 2: 300, 30: 1000}
    streams = spark.createDataFrame([(s, n, 0.1, 0.05, 0.1) for s, n in params.items()], PARAMS)
    for stop in stops:
        write(tmp_path / "in", feeds, parts, range(done, stop))
        got, done = feed_frequent_items_job(spark, f"{tmp_path}/in", streams, f"{tmp_path}/out", files).collect(), stop
    for s, n in params.items():
        first = items(feeds[s])[:n]
        counts = Counter(first)
        often = {i for i, c in counts.items() if c / len(first) >= 0.1}
        rows = [r for r in got if r.stream_id == s]
        assert {r.item for r in rows if r.method == "exact"} == often
        assert all(r.cnt == counts[r.item] and (r.label == "+") == (r.item in often) for r in rows)
        assert 1 <= len({r.item for r in rows if r.method == "reservoir"}) <= 10
        assert all(r.cnt >= 0.05 * len(first) for r in rows if r.method == "sticky")
    landed = read_epochs(spark, f"{tmp_path}/out", "arrivals", ARRIVALS).collect()
    for s, lines in feeds.items():
        mine = sorted((r.seq, r.line) for r in landed if r.stream_id == s)
        assert mine == list(enumerate(lines))[: len(mine)] and (len(mine) == len(lines) or len(items(dict(mine).values())) >= params[s])
    refused = read_epochs(spark, f"{tmp_path}/out", "rejected", REJECTED).collect()
    assert {(r.stream_id, r.seq) for r in refused} == {(r.stream_id, r.seq) for r in landed if not items([r.line])}


def test_the_same_samples_however_the_feed_is_cut(spark, tmp_path):
    feeds = made_up_feeds()
    streams = spark.createDataFrame([(s, 350, 0.1, 0.05, 0.1) for s in feeds], PARAMS)
    results = []
    for parts in (1, 6):
        write(tmp_path / str(parts), feeds, parts, range(parts))
        results.append(sorted(tuple(r) for r in feed_frequent_items_job(spark, f"{tmp_path}/{parts}", streams, f"{tmp_path}/out-{parts}", 2).collect()))
    assert results[0] == results[1]


def test_tables_are_streamed_from_an_address_with_a_scheme(spark, sf0001):
    assert sorted(map(tuple, streaming_item_counts(spark, f"file:{sf0001}").collect())) == sorted(map(tuple, streaming_item_counts(spark, sf0001).collect()))
