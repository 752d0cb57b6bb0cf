"""Merge table, streams and file formats on small rows made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from specnorm.operators.cleaners import clean_attributes
from specnorm.plans import reports
from specnorm.plans.common import global_rank
from specnorm.plans.reports import approx_distinct_values_per_attribute, unit_spelling_suggestions, unknown_unit_report
from specnorm.sources import io
from specnorm.schema import MissingColumnsError
from specnorm.streaming.changes import CHANGE_SCHEMA, stream_review_queue, stream_unknown_units_hourly

ROWS = "row_id long, ext_pid string, l3_name string, attribute_name string, attribute_value string, source string, loaded_at timestamp"


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2026, 3, 2, hour, minute)


def change(number, pid, name, value, op, changed, hour):
    return (number, pid, "bolts", name, value, op, changed, at(min(hour, 23)), hour)


def write_files(spark, folder, batches):
    """One file for each batch, oldest first."""
    os.makedirs(folder)
    for i, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, CHANGE_SCHEMA).toPandas()
        path = os.path.join(folder, f"{i}.parquet")
        frame.to_parquet(path, coerce_timestamps="us", index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_unknown_units_by_hour_with_a_watermark(spark, units, tmp_path):
    times = [[(16, 30)], [(10, 20), (9, 20), (16, 40)], [(10, 25), (8, 10), (17, 0)]]
    batches = [[change(10 * h + i, "p", "size", "5 foo", "upsert", at(*t), 20 + h) for i, t in enumerate(b)] for h, b in enumerate(times)]
    for files in (1, 3):
        root = tmp_path / str(files)
        write_files(spark, root / "in", batches)
        result = stream_unknown_units_hourly(spark, str(root / "in"), units, str(root / "check"), str(root / "out"), files_per_batch=files)
        assert {(r.window_start.hour, r.written_unit, r.changes) for r in result.collect()} == {(10, "foo", 2), (16, "foo", 2), (17, "foo", 1)}


def test_unknown_units_of_a_split_delivery_and_a_restart(spark, units, tmp_path):
    """The two files of one delivery hour don't close each other's hours; a second run adds new changes only."""
    early, late = change(1, "p", "size", "5 foo", "upsert", at(20), 1), change(2, "p", "size", "6 foo", "upsert", at(3), 1)
    write_files(spark, tmp_path / "in", [[early], [late]])

    def counts():
        result = stream_unknown_units_hourly(spark, str(tmp_path / "in"), units, str(tmp_path / "check"), str(tmp_path / "out"))
        return {(r.window_start.hour, r.written_unit, r.changes) for r in result.collect()}

    assert counts() == {(20, "foo", 1), (3, "foo", 1)}
    found = tmp_path / "out" / "found"
    before = {p: p.stat().st_mtime_ns for p in found.rglob("*.parquet")}
    write_files(spark, tmp_path / "more", [[early, change(3, "p", "size", "7 bar", "upsert", at(20), 2), change(4, "p", "size", "8 bar", "upsert", at(4), 2)]])
    os.rename(tmp_path / "more" / "0.parquet", tmp_path / "in" / "2.parquet")
    assert counts() == {(20, "foo", 1), (3, "foo", 1), (20, "bar", 1)}
    assert before.items() <= {p: p.stat().st_mtime_ns for p in found.rglob("*.parquet")}.items()


def test_changes_delivered_late_are_reviewed_once(spark, units, tmp_path):
    late = change(3, "p", "size", "7 foo", "upsert", at(1), 2)
    write_files(spark, tmp_path / "in", [[change(1, "p", "size", "5 foo", "upsert", at(9), 9)], [change(2, "p", "size", "6 foo", "upsert", at(12), 12)], [late], [late]])
    queue = stream_review_queue(spark, str(tmp_path / "in"), units, str(tmp_path / "check"), str(tmp_path / "out"))
    assert sorted(r.change_id for r in queue.collect()) == [1, 2, 3]


def test_csv_is_read_by_header_and_keeps_empty_text(spark, tmp_path):
    values = [' a "b", c\nd ', "", None, "5 mm"]
    rows = spark.createDataFrame([(i, f"p{i}", "x", "size", v) for i, v in enumerate(values)],
                                 "`Row ID` long, `Ext PID` string, `L3 Name` string, Attribute string, VALUE string")
    for name, frame in (("one", rows.where("`Row ID` < 2")), ("two", rows.where("`Row ID` >= 2").select("VALUE", "Ext PID", "Attribute", "L3 Name", "Row ID"))):
        frame.write.options(**io.CSV_OPTIONS, emptyValue='""').csv(str(tmp_path / "csv" / f"part={name}"))
    got = io.read_attributes(spark, str(tmp_path / "csv" / "*"), "csv")
    assert {r.row_id: r.attribute_value for r in got.collect()} == dict(enumerate(values))
    rows.drop("Attribute").write.options(**io.CSV_OPTIONS).csv(str(tmp_path / "bad"))
    with pytest.raises(MissingColumnsError, match="attribute_name"):
        io.read_attributes(spark, str(tmp_path / "bad"), "csv")


def test_unprocessed_rows_survive_their_files(spark, units, tmp_path):
    rows = spark.createDataFrame([(1, "p", "x", "size", "", "s", at(0)), (2, "p", "x", "size", None, "s", at(0)), (3, "p", "x", "size", "9 a 9", "s", at(0))], ROWS)
    io.write_unprocessed(clean_attributes(rows, units), str(tmp_path / "out"))
    assert {r.row_id: r.attribute_value for r in io.read_export(spark, str(tmp_path / "out")).collect()} == {1: "", 2: None, 3: "9 a 9"}


def test_units_are_read_from_a_named_table(spark, units):
    units.createOrReplaceTempView("shared_units")
    assert io.read_units(spark, "shared_units", "table").count() == units.count()


def test_unknown_unit_behind_a_range_and_exact_small_counts(spark, units):
    rows = spark.createDataFrame([(1, "p", "x", "size", "5 to 10 foo", "s", at(0)), (2, "p", "x", "size", "5 mm to 10 bar", "s", at(0)),
                                  (3, "p", "x", "size", "4 foo", "s", at(0))], ROWS)
    report = unknown_unit_report(clean_attributes(rows, units), units)
    assert [(r.written, r.rows, r["rank"]) for r in report.orderBy("rank").collect()] == [("foo", 2, 1), ("bar", 1, 2)]
    many = spark.range(5000).selectExpr("concat('a', id % 40) attribute_name", "cast(id % 3960 as string) attribute_value")
    assert {r.distinct_estimate for r in approx_distinct_values_per_attribute(many).collect()} == {99.0}


@pytest.mark.parametrize("block", [3, 1000])
def test_nearest_dictionary_spelling(spark, units, monkeypatch, block):
    monkeypatch.setattr(reports, "SPELLING_BLOCK", block)
    rows = spark.createDataFrame([(i, "p", "x", "size", f"5 {unit}", "s", at(0)) for i, unit in enumerate(["MM", "inche", "vlts", "lbz", "MM"])], ROWS)
    found = unit_spelling_suggestions(clean_attributes(rows, units), units).collect()
    assert {tuple(r) for r in found} == {("MM", "mm", "mm", 0), ("inche", "inch", "in", 1), ("vlts", "volts", "V", 1), ("lbz", "lb", "lb", 1)} and len(found) == 4


def test_ranks_have_no_gaps(spark):
    ranked = global_rank(spark.range(200_000).withColumn("n", F.xxhash64("id")), [F.col("n")])
    row = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(row) == (1, 200_000, 200_000)
