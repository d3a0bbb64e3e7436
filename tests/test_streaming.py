import os
import tempfile

from tessera import streaming as ST


def test_streaming_range_query(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("1,1,2,2\n5,5,50,50\nnot,a,rect,angle\n")
    lines = ST.rectangle_line_stream(spark, src)
    q = (ST.streaming_range_query(lines, (0, 0, 10, 10)).writeStream.format("memory")
         .queryName("range_hits").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination(120)
    rows = spark.sql("SELECT x1, y1, x2, y2 FROM range_hits").collect()
    assert [(r.x1, r.y1, r.x2, r.y2) for r in rows] == [(1.0, 1.0, 2.0, 2.0)]
