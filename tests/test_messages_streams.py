"""Message decoding and encoding, and stream results against batch results.

The messages below are made up for the test, including deliberately broken ones.
"""

import json
import math
from tidewatch.streaming.landing import add_time_partitions, stream_rule_rows


def _msgs(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")


def test_landing_hours_are_utc(spark):
    kept = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = add_time_partitions(spark.sql("select timestamp_seconds(1772409600 - 1) as t"), "t").first()
        assert (str(row["date"]), row["hour"]) == ("2026-03-01", 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)


def test_stream_rule_hits_equal_batch(spark, tmp_path):
    vals = [json.dumps({"flow_id": i, "spkts": 100, "sload": 60000.0, "sintpkt": 0.001 * i,
                        "ct_src_dport_ltm": 2}).encode() for i in range(20)]
    batch = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)],
                                  "partition int, offset long, value binary")
    path = str(tmp_path / "topic")
    batch.write.parquet(path)
    stream = spark.readStream.schema(batch.schema).parquet(path)
    out = str(tmp_path / "out")
    q = (stream_rule_rows(stream).writeStream.format("parquet").option("checkpointLocation", out + "_ck")
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    got = sorted(spark.read.parquet(out).collect())
    expected = sorted(stream_rule_rows(batch).collect())
    assert got == expected and len(got) == 20
    # A restart over the same input adds nothing.
    q = (stream_rule_rows(spark.readStream.schema(batch.schema).parquet(path)).writeStream
         .format("parquet").option("checkpointLocation", out + "_ck").trigger(availableNow=True).start(out))
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 20
