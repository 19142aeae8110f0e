"""Raw text sources: point files with line numbers, and item lines landed with arrival numbers."""

import os
import tempfile

from farpoint.plans import quality
from farpoint.sources.text import land_item_lines, read_item_lines_stream, read_point_text
from farpoint.streaming.runner import committed_epochs


def test_point_text_lines_keep_file_order_and_quarantine_bad_ones(spark):
    folder = tempfile.mkdtemp(prefix="points-text-")
    # Made-up point files: a header, a blank line, a padded value, an extra field and a bad number.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("x,y\n1.0,2.5\n\n 3 , 4 ,tag\nn/a,1\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("-1e3,7\n")
    lines = read_point_text(spark, folder, dataset_id=9)
    rows = lines.orderBy("file_name", "line_no").collect()
    assert [(os.path.basename(r.file_name), r.line_no) for r in rows] == [
        ("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("b.csv", 1)
    ]
    assert lines.select("line_id").distinct().count() == 6
    parsed = quality.parsed_point_lines(lines)
    got = {(os.path.basename(r.file_name), r.line_no): (r.x, r.y, r.reason) for r in parsed.collect()}
    assert got[("a.csv", 1)] == (None, None, "not_a_number")
    assert got[("a.csv", 2)] == (1.0, 2.5, None)
    assert got[("a.csv", 3)] == (None, None, "blank")
    assert got[("a.csv", 4)] == (3.0, 4.0, None)
    assert got[("a.csv", 5)] == (None, None, "not_a_number")
    assert got[("b.csv", 1)] == (-1000.0, 7.0, None)


def test_item_lines_are_landed_with_increasing_seq(spark):
    folder = tempfile.mkdtemp(prefix="items-text-")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    for n, body in enumerate(["7\n+7\n 12 \n", "x\n-3\n"]):
        path = os.path.join(src, f"part-{n}.txt")
        with open(path, "w") as f:
            f.write(body)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))
    out = os.path.join(folder, "landed")
    stream = read_item_lines_stream(spark, "text", path=src, maxFilesPerTrigger="1")
    land_item_lines(stream, stream_id=5, out=out, checkpoint=os.path.join(folder, "ckpt"))
    assert len(committed_epochs(spark, out)) == 2
    landed = spark.read.parquet(out).orderBy("seq").collect()
    assert [r.line for r in landed] == ["7", "+7", " 12 ", "x", "-3"]
    assert all(a.seq < b.seq for a, b in zip(landed, landed[1:]))
    assert {r.stream_id for r in landed} == {5}
