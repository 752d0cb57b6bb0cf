"""Catalogue upkeep: history, synonyms, common units, stored results and data types, against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from specnorm.operators.cleaners import clean_attributes
from specnorm.plans.prior import compare_with_prior_results
from specnorm.plans.store import ResultStore, apply_dictionary_update, apply_review_corrections, read_corrections
from specnorm.schema import RESULT_TABLE_NAMES

ROWS = "row_id long, ext_pid string, l3_name string, attribute_name string, attribute_value string, source string, loaded_at timestamp"
CHANGES = ("change_id long, ext_pid string, l3_name string, attribute_name string, attribute_value string, op string, "
           "changed_at timestamp, received_at timestamp, batch_hour long")
VALUES = ["5 mm", "3 x 4 in.", "Steel", None, "7 foo", "1 to 3 cm", "#10-32", "5 MM", "12volts", "2 mm to 4 MM", "3 deg F", "90 %%"]


def at(minute: int) -> datetime:
    return datetime(2026, 3, 2) + timedelta(minutes=minute)


def test_earlier_displays_against_present_ones(spark, units):
    columns = "ext_pid string, l3_name string, attribute_name string, attribute_value string, display_value string, mod_reason string, data_type string"
    rows = [("p1", "Nuts", "size", "rp_5 mm", "rp_5 mm", None, "x"), ("p1", "nuts", "Size ", "5 mm", "5 mm", " ", None),  # same as now
            ("p2", None, "size", "5 foo", "5 foo", "", None), ("p2", None, "size", "5 foo", "7", None, None), ("p2", None, "size", "5 foo", "8", "bad", None),
            ("p3", "nuts", None, "6 millimeter", None, "Invalid unit", None), ("p4", "nuts", "size", "5 foo", None, "Invalid unit", None),
            ("p5", "nuts", "thread", " #10-32", "#10-32", None, None), ("p6", "nuts", "dim", "3 mm x 4 mm", "3 mm", None, None), ("p7", "nuts", "a", None, " ", None, None)]
    found = {tuple(r)[:4]: (r.lost, r.gained) for r in compare_with_prior_results(spark.createDataFrame(rows, columns), units).collect()}
    assert found == {("p2", None, "size", "5 foo"): (["5 foo", "7"], []), ("p3", "nuts", None, "6 millimeter"): ([], ["6 mm"]),
                     ("p6", "nuts", "dim", "3 mm x 4 mm"): ([], ["4 mm"])}


def rows_of(frame):
    return Counter(tuple(r) for r in frame.select(*RESULT_TABLE_NAMES).collect())


@pytest.fixture
def catalogue(spark):
    names = ["size", "thread size", "Material", None]
    return spark.createDataFrame([(i, f"p{i % 9}", "nuts", names[i % 4], value, "s", at(0)) for i, value in enumerate(VALUES * 6)], ROWS)


def test_dictionary_update_cleans_what_depends_on_it(spark, units, catalogue, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    old = clean_attributes(catalogue, units)
    store.create(old, units, buckets=5)
    revised = units.withColumn("space", F.when(F.col("display") == "V", "space").otherwise(F.col("space"))).where("units <> 'deg F'").unionByName(
        spark.createDataFrame([(99, "MM", "mm")], "ordinal int, units string, display string"), allowMissingColumns=True)
    changes = apply_dictionary_update(store, revised).collect()
    new = clean_attributes(catalogue, revised)
    assert rows_of(store.read()) == rows_of(new)
    before, after = ({(r.row_id, r.part_index): r for r in f.collect()} for f in (old, new))
    assert {(r.row_id, r.part_index): (r.old_status, r.new_status, r.old_reason, r.new_reason, r.old_unit1, r.new_unit1, r.old_display, r.new_display) for r in changes} == {
        k: (b.status, a.status, b.mod_reason, a.mod_reason, b.unit1, a.unit1, b.display_value, a.display_value) for k, b in before.items() if b != (a := after[k])}
    assert {"5 mm", "12 V", "2 mm to 4 mm", None} <= {r.new_display for r in changes}
    assert apply_dictionary_update(store, revised).count() == 0 and rows_of(store.read()) == rows_of(new)
    with pytest.raises(FileExistsError):
        store.create(old, units)


def test_corrections_replace_whole_rows(spark, units, catalogue, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    store.create(clean_attributes(catalogue, units), units, buckets=5)
    wrong = {r.row_id: r.attribute_value for r in store.read().where("status <> 'passed'").collect()}
    right = {i: v and v.replace("MM", "mm").replace("%%", "mm") for i, v in wrong.items()}
    # Made-up reviewers' lines: blank headers, a guard prefix on each value, and one line twice.
    lines = ["Row ID,Attribute Value", *(f"{i}," if v is None else f'{i},"rp_{v}"' for i, v in right.items())]
    (tmp_path / "reviewed.csv").write_text("\n".join([*lines, lines[-1]]))
    corrections = read_corrections(spark, str(tmp_path / "reviewed.csv"))
    report = apply_review_corrections(store, corrections, units).collect()
    assert {r.row_id: (r.old_value, r.new_value) for r in report} == {i: (wrong[i], v) for i, v in right.items() if v != wrong[i]}
    assert all(r.accepted and r.reasons == [] for r in report) and len(report) == 18
    corrected = catalogue.collect()
    corrected = spark.createDataFrame([(r.row_id, r.ext_pid, r.l3_name, r.attribute_name, right.get(r.row_id, r.attribute_value), "s", at(0)) for r in corrected], ROWS)
    assert rows_of(store.read()) == rows_of(clean_attributes(corrected, units))
    assert apply_review_corrections(store, corrections, units).count() == 0


def test_update_stores_replaced_rows_only(spark, units, catalogue, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"), fold_after=3)
    store.create(clean_attributes(catalogue, units), units)
    files = {f.name for f in (tmp_path / "store" / "results").rglob("*.parquet")}
    want = {r.row_id: r.attribute_value for r in catalogue.collect()}
    for value in ("6 mm", "7 mm", "8 mm", "9 mm"):  # the third makes the store write all rows together
        replaced = catalogue.where("row_id in (1, 2)").withColumn("attribute_value", F.lit(value))
        store.replace(clean_attributes(replaced, units))
        want |= {1: value, 2: value}
        expected = catalogue.drop("attribute_value").join(spark.createDataFrame(list(want.items()), "row_id long, attribute_value string"), "row_id")
        assert rows_of(store.read()) == rows_of(clean_attributes(expected, units))
        assert files <= {f.name for f in (tmp_path / "store" / "results").rglob("*.parquet")}
        if value == "6 mm":
            assert spark.read.parquet(store.results_path).where("version = 1").count() == 2
