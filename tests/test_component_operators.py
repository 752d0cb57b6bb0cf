"""Each component operator on a small table with its expected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from specnorm.operators import cleaners as C
from specnorm.operators.prepare import add_guard_prefix, conform_schema
from specnorm.schema import RESULT_NAMES, WORKING_NAMES, MissingColumnsError
from specnorm.sources import io
from tests.conftest import attribute_frame

VALUES = {
    1: ("size", "-1 1/2 inch"), 2: ("size", "rp_1,250.50 lbs"), 3: ("size", "3/0 mm"), 4: ("size", "5 MM"), 5: ("size", "7"), 6: ("size", None), 7: ("size", "red"),
    11: ("Thread Size", "#10-32"), 12: ("thread size", " 5/8 in. - 11 "), 13: ("size", "#10-32"), 14: ("thread size", "M12 X 1.5 mm"), 15: ("screw size", "m8×1.5/2"),
    16: ("thread size", "M8"), 17: ("thread size", "M6 x 1.5.2"), 18: ("thread size", "M6 x 3/4"), 19: ("thread size", "M6 x 1/2/3"),
    21: ("size", "+5 to -10 mm"), 22: ("size", "1 cm to 2 volts"), 23: ("size", "1 foo to 2/0 mm"), 24: ("size", "2 deg F to 3"), 31: ("size", "2 x 3 inch"),
}


@pytest.fixture(scope="module")
def table(spark):
    return attribute_frame(spark, [(i, *v) for i, v in VALUES.items()])


def rows(frame, *columns):
    return {tuple(r) for r in frame.select(*columns).collect()} if columns else {tuple(r) for r in frame.collect()}


def test_quantities_in_parts(table):
    found = {r.row_id: (r.sign, r.number, r.unit) for r in C.extract_quantities(table).collect() if r.matched}
    assert found == {1: ("-", "1 1/2", "inch"), 2: (None, "1,250.50", "lbs"), 3: (None, "3/0", "mm"), 4: (None, "5", "MM"), 5: (None, "7", None)}
    assert C.extract_quantities(table).count() == len(VALUES)
    assert rows(C.evaluate_quantities(table)) == {(1, "mixed", 1.5, None), (2, "decimal", 1250.5, None), (3, "simple", None, "Division by zero in simple fraction"),
                                                  (4, "decimal", 5.0, None), (5, "decimal", 7.0, None)}
    assert rows(C.format_magnitudes(table)) == {(1, 1.5, "1.5"), (2, 1250.5, "1250.5"), (4, 5.0, "5"), (5, 7.0, "7")}


def test_units_of_quantities(table, units):
    assert rows(C.standardize_units(table, units)) == {(1, "inch", "in", True), (2, "lbs", "lb", True), (3, "mm", "mm", True), (4, "MM", "MM", False), (5, None, None, True)}
    assert rows(C.unknown_units(table, units)) == {(4, "cat", "size", "5 MM", "MM")}
    assert {r for r in rows(C.attach_unit_metadata(table, units)) if r[0] < 30} == {(1, 0, "in", True, True), (2, 0, "lb", False, True), (5, 0, None, False, False),
                                                                                  (21, 0, "mm", False, True), (24, 0, "°F", False, False)}


def test_threads_in_parts(table):
    assert rows(C.split_imperial_threads(table)) == {(11, 0, "thread dia.", "10", True), (11, 1, "threads per inch", "32", True),
                                                     (12, 0, "thread dia.", "5/8 in.", False), (12, 1, "threads per inch", "11", False)}
    pitches = {14: ("12", "1.5"), 15: ("8", "1.5/2"), 17: ("6", "1.5.2"), 18: ("6", "3/4"), 19: ("6", "1/2/3")}
    assert rows(C.split_metric_threads(table)) == {(i, n, ("thread dia.", "thread pitch")[n], p[n]) for i, p in pitches.items() for n in (0, 1)}


def test_a_pitch_that_is_no_number_is_rejected(table, units):
    found = {r.row_id: (r.value1, r.data_type, r.mod_reason) for r in C.clean_threads(table, units).where("part_index = 1").collect()}
    bad, good = (None, None, "No recognizable numeric format"), "numerical_without_unit"
    assert found == {11: ("32", good, None), 12: ("11", good, None), 14: ("1.5", good, None), 15: bad, 17: bad, 18: ("0.75", good, None), 19: bad}


def test_ranges_before_and_after_validation(table, units):
    assert rows(C.extract_ranges(table, units)) == {
        (21, "+", "5", None, None, "-", "10", "mm", None), (22, None, "1", "cm", None, None, "2", "V", None),
        (23, None, "1", "foo", "Invalid unit", None, None, "mm", "Division by zero in simple fraction"), (24, None, "2", "°F", None, None, "3", None, None)}
    assert rows(C.validate_ranges(table, units)) == {(21, "-", "10", "mm", "+", "5", "mm", "passed", None), (22, None, "1", "cm", None, "2", "V", "mod", "Unit mismatch in range"),
                                                     (24, None, "2", "°F", None, "3", "°F", "passed", None)}


def test_review_queue_holds_every_rejection(table, units):
    found = C.review_queue(C.clean_attributes(table, units))
    assert rows(found, "row_id", "part_index", "mod_reason") == {
        (3, 0, "Division by zero in simple fraction"), (4, 0, "Invalid unit"), (22, 0, "Unit mismatch in range"), (23, 0, "Invalid unit")}


def test_working_table(spark):
    frame = spark.createDataFrame([("p", "c", "a", 5, "x", "extra")], "ext_pid string, l3_name string, attribute_name string, attribute_value int, value1 string, other string")
    found = conform_schema(frame)
    assert found.columns == WORKING_NAMES and found.first().attribute_value == "5" and found.first().value1 == "x"
    assert found.first().row_id == conform_schema(frame).first().row_id is not None
    assert all(conform_schema(frame, reset=True).first()[c] is None for c in RESULT_NAMES)
    with pytest.raises(MissingColumnsError, match="l3_name"):
        conform_schema(frame.drop("l3_name"))
    guarded = add_guard_prefix(found).first()
    assert (guarded.attribute_value, guarded.value1, guarded.value2, guarded.ext_pid) == ("rp_5", "rp_x", None, "p")


def test_written_results_read_back(table, units, tmp_path, spark):
    results = C.clean_attributes(table, units)
    io.write_results(results, str(tmp_path / "out"))
    found = io.read_export(spark, str(tmp_path / "out"))
    taken = results.where("status <> 'remain'")
    assert rows(found, "folder", "step", "row_id", "part_index", "display_value") == rows(
        taken.withColumn("shown", F.concat(F.lit("rp_"), "display_value")), "status", "step", "row_id", "part_index", "shown")
    with pytest.raises(FileExistsError):
        io.write_results(results, str(tmp_path / "out"))


def test_huge_numbers_print_every_digit(spark, units):
    values = [9.5e37, 1e38, 1.2345e40, 2.0**130, 1e41 / 3, 7e150]
    frame = attribute_frame(spark, [(i, "size", f"{int(v)} inch") for i, v in enumerate(values)])
    digits = {(i, str(int(v))) for i, v in enumerate(values)}
    assert rows(C.format_magnitudes(frame), "row_id", "text") == rows(C.render_fractions(frame, units), "row_id", "fraction_text") == digits
    assert rows(C.clean_attributes(frame, units), "row_id", "value1", "display_value") == {(i, d, f"{d} in") for i, d in digits}
    double = attribute_frame(spark, [(i, "size", f"{int(v)} mm to 1 mm") for i, v in enumerate(values)])
    assert rows(C.validate_ranges(double, units), "row_id", "value1") == rows(C.extract_ranges(double, units), "row_id", "value1") == digits
