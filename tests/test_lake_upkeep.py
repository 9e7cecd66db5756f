"""Loading the capture into the lake and rewriting the lake: repeats, odd values and second runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.schema import FLOW_FIELDS, FLOW_SCHEMA, LAKE_EXTRA
from tidewatch.plans import lake_upkeep as UP

LANDED = dt.datetime(2024, 5, 1, 23, 30, tzinfo=dt.timezone.utc)


def _flows(spark, rows):
    """Flow rows from partial records; fields not given are null."""
    return spark.createDataFrame([tuple(row.get(name) for name, _ in FLOW_FIELDS) for row in rows], FLOW_SCHEMA)


def _lake(spark, rows, times):
    landed = [tuple(row.get(name) for name, _ in FLOW_FIELDS) + (at, at.date(), at.hour) for row, at in zip(rows, times)]
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in FLOW_FIELDS + LAKE_EXTRA)
    return spark.createDataFrame(landed, schema)


def test_backfill_skips_landed_flows_and_a_second_run_adds_nothing(spark):
    capture = (_flows(spark, [{"flow_id": 1, "stime": 3_600}, {"flow_id": 2, "stime": 90_000, "label": 0},
                              {"flow_id": 2, "stime": 90_000, "label": 0}, {"flow_id": 3}])
               .withColumn("is_ftp_login", F.when(F.col("flow_id") == 2, F.lit(1.5)).otherwise(F.lit(1.0)))
               .withColumn("binary_label", F.lit(1)))
    lake = _lake(spark, [{"flow_id": 1}, {}], [LANDED, LANDED])
    new, untimed = UP.backfill(capture, lake)
    row, = new.collect()
    assert (row.flow_id, row.label, row.is_ftp_login, row.date, row.hour) == (2, 1, None, dt.date(1970, 1, 2), 1)
    assert [r.flow_id for r in untimed.collect()] == [3]
    assert UP.backfill(capture, lake.unionByName(new))[0].count() == 0


def test_backfill_names_missing_columns(spark):
    capture = _flows(spark, []).drop("stime", "dur", "label")
    with pytest.raises(ValueError, match="dur, label, stime"):
        UP.capture_as_flows(capture)


def test_compaction_keeps_the_first_delivery_and_is_stable(spark):
    later = LANDED + dt.timedelta(hours=1)
    nan = float("nan")
    lake = _lake(spark, [{"flow_id": 1, "dur": 0.0, "sload": nan}, {"flow_id": 1, "dur": -0.0, "sload": nan},
                         {"flow_id": 1, "sload": nan}, {}], [later, LANDED, later, LANDED])
    kept, unparsable = UP.compact(lake)
    assert sorted((r.dur is None, r.date, r.hour) for r in kept.collect()) == [
        (False, dt.date(2024, 5, 1), 23), (True, dt.date(2024, 5, 2), 0)]
    assert unparsable.count() == 1
    again, none = UP.compact(kept)
    assert again.exceptAll(kept.select(*again.columns)).count() == 0 and again.count() == 2 and none.count() == 0


def test_appending_no_rows_gives_an_empty_lake(spark, tmp_path):
    rows = _lake(spark, [{"flow_id": 1}], [LANDED])
    assert UP.append_to_lake(rows.limit(0), str(tmp_path / "lake")).count() == 0
    assert UP.append_to_lake(rows, str(tmp_path / "lake")).collect() == rows.collect()
