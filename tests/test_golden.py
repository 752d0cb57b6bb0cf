"""Hand-traced expected results of the cleaning cascade on small inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from specnorm.operators.cleaners import clean_attributes, step_metrics
from specnorm.operators.engine import CleanOptions
from tests.conftest import attribute_frame

SIZE, THREAD = "size", "thread size"

CASES = [
    # text
    (1, SIZE, "stainless steel"), (2, SIZE, "zinc-PLATED"), (3, SIZE, "Grade 8"),
    (4, SIZE, " brass "), (5, SIZE, "red,dark blue"), (6, SIZE, "For Use With Pumps"),
    (7, SIZE, "Red, made for wet rooms"), (8, THREAD, "m10 x 1.25"),
    # quantities
    (20, SIZE, "RP_1,250.50 lbs"), (21, SIZE, '1 1/2"'), (22, SIZE, ".25 in."),
    (23, SIZE, "5/16 inch"), (24, SIZE, "1/32 in"), (25, SIZE, "0.12345 mm"),
    (26, SIZE, "-40 deg F"), (27, SIZE, "+12 volts"), (28, SIZE, "1,000"),
    (29, SIZE, "1/0 inch"), (30, SIZE, "2 1/0"), (31, SIZE, "5 MM"), (32, SIZE, "5."),
    (33, SIZE, "316 stainless"),
    # threads
    (40, THREAD, "#10-32"), (41, THREAD, "3/8 - 16"), (42, THREAD, "5/8 in - 11"),
    (43, THREAD, "1/0-20"),
    # dimensions
    (50, SIZE, "10 x 20 x 30 cm"), (51, SIZE, "5×7 in"), (52, SIZE, "2 foo x 3 mm"),
    (53, SIZE, "10 px x 20 px"),
    # ranges
    (60, SIZE, "5 to 10 mm"), (61, SIZE, '1/4" to 1/2 inch'), (62, SIZE, "+10 to -5 deg F"),
    (63, SIZE, "20 to 10"), (64, SIZE, "1 inch to 5 cm"), (65, SIZE, "1 ton to 2 ton"),
    (66, SIZE, "5 foo to 10 mm"),
    # unprocessed
    (80, SIZE, "50%"), (81, SIZE, "10 m/s"), (82, SIZE, "1e5"), (83, SIZE, "1,5"),
    (84, SIZE, "1-1/2"), (85, SIZE, "5-10 mm"), (86, SIZE, "5 mm "), (87, SIZE, "1 x 2 x 3 x 4"),
    (88, SIZE, ""), (89, SIZE, "#10-32"), (90, SIZE, None), (91, THREAD, "1/4-20 UNC"),
]


@pytest.fixture(scope="module")
def result(spark, units):
    out = clean_attributes(attribute_frame(spark, CASES), units).collect()
    rows = {}
    for r in out:
        rows[(r.row_id, r.part_index)] = r
    return rows


def test_text(result):
    expected = {
        1: ("categorical", "Stainless Steel"), 2: ("categorical", "Zinc-Plated"),
        3: ("categorical", "Grade 8"), 4: ("categorical", " Brass "),
        5: ("categorical2", "Red, Dark Blue"), 6: ("varchar", "for use with pumps"),
        7: ("varchar", "red, made for wet rooms"), 8: ("categorical", "M10 X 1.25"),
    }
    for rid, (dt, display) in expected.items():
        r = result[(rid, 0)]
        assert (r.step, r.status, r.data_type, r.display_value) == ("text", "passed", dt, display)
    assert result[(4, 0)].value1 == " brass "


def test_quantities(result):
    expected = {
        20: (None, "1250.5", "lb", "1250.5 lb", None),
        21: (None, "1.5", "in", "3/2 in", None),
        22: (None, "0.25", "in", "1/4 in", None),
        23: (None, "0.3125", "in", "3/10 in", None),
        24: (None, "0.0312", "in", "0/1 in", None),
        25: (None, "0.1235", "mm", "0.1235 mm", None),
        26: ("-", "40", "°F", "-40°F", None),
        27: ("+", "12", "V", "+12V", None),
        28: (None, "1000", None, "1,000", None),
        29: (None, None, "inch", None, "Division by zero in simple fraction"),
        30: (None, None, None, None, "Division by zero in mixed fraction"),
        31: (None, "5", "MM", None, "Invalid unit"),
        32: (None, "5", ".", None, "Invalid unit"),
        33: (None, "316", "stainless", None, "Invalid unit"),
    }
    for rid, want in expected.items():
        r = result[(rid, 0)]
        assert r.step == "quantity"
        assert (r.polarity1, r.value1, r.unit1, r.display_value, r.mod_reason) == want, rid
        assert r.status == ("passed" if want[4] is None else "mod")
    assert result[(28, 0)].data_type == "numerical_without_unit"
    assert result[(20, 0)].data_type == "numerical_with_unit"


def test_threads(result):
    r0, r1 = result[(40, 0)], result[(40, 1)]
    assert (r0.child_attribute, r0.value1, r0.polarity1) == ("thread dia.", "10", "#")
    assert (r1.child_attribute, r1.value1) == ("threads per inch", "32")
    assert r0.key_value == r1.key_value == 40
    assert r0.display_value == r1.display_value == "#10-32"
    assert result[(41, 0)].value1 == "0.375" and result[(41, 1)].value1 == "16"
    assert (result[(42, 0)].value1, result[(42, 0)].unit1) == ("0.625", "in")
    assert result[(42, 1)].value1 == "11"
    assert result[(43, 0)].status == "mod"
    assert result[(43, 0)].mod_reason == "Division by zero in simple fraction"
    assert (result[(43, 1)].status, result[(43, 1)].value1) == ("passed", "20")


def test_metric_threads_when_thread_step_first(spark, units):
    rows = [(1, THREAD, "M12 × 1.5"), (2, THREAD, "m10 x 1.25"), (3, THREAD, "M12 X 1.5"),
            (4, THREAD, "M12 x 1.5 mm"), (5, THREAD, "M12 x 1.5/2")]
    opts = CleanOptions(steps=("thread", "text", "quantity", "dimension", "range"))
    out = {(r.row_id, r.part_index): r for r in
           clean_attributes(attribute_frame(spark, rows), units, opts).collect()}
    for rid, dia, pitch in [(1, "12", "1.5"), (2, "10", "1.25"), (3, "12", "1.5"), (4, "12", "1.5")]:
        assert out[(rid, 0)].value1 == dia and out[(rid, 1)].value1 == pitch
        assert out[(rid, 1)].child_attribute == "thread pitch"
        assert out[(rid, 0)].status == out[(rid, 1)].status == "passed"
    assert out[(5, 0)].status == "passed"
    assert (out[(5, 1)].status, out[(5, 1)].mod_reason) == ("mod", "No recognizable numeric format")
    assert out[(5, 1)].data_type is None


def test_dimensions(result):
    got = [(result[(50, i)].value1, result[(50, i)].unit1, result[(50, i)].display_value)
           for i in range(3)]
    assert got == [("10", None, "10 x 20 x 30 cm"), ("20", None, "10 x 20 x 30 cm"),
                   ("30", "cm", "30 cm")]
    assert [(result[(51, i)].display_value) for i in range(2)] == ["5×7 in", "7 in"]
    assert (result[(52, 0)].status, result[(52, 0)].mod_reason) == ("mod", "Invalid unit")
    assert result[(52, 1)].display_value == "3 mm"
    assert [result[(53, i)].display_value for i in range(2)] == ["10px", "20px"]
    assert (52, 2) not in result


def test_ranges(result):
    expected = {
        60: ("5 mm to 10 mm", None), 61: ("1/4 in to 1/2 in", None),
        62: ("-5°F to +10°F", None), 63: ("20 to 10", None),
        64: (None, "Unit mismatch in range"), 65: ("1 ton to 2 ton", None),
        66: (None, "Invalid unit"),
    }
    for rid, (display, reason) in expected.items():
        r = result[(rid, 0)]
        assert (r.step, r.data_type, r.display_value, r.mod_reason) == \
            ("range", "range1", display, reason), rid
    r = result[(62, 0)]
    assert (r.polarity1, r.value1, r.unit1, r.polarity2, r.value2, r.unit2) == \
        ("-", "5", "°F", "+", "10", "°F")
    assert result[(60, 0)].key_value is None


def test_unprocessed(result):
    for rid in range(80, 92):
        r = result[(rid, 0)]
        assert (r.step, r.status, r.mod_reason) == ("none", "remain", "Unprocessed by any cleaner")
        assert r.data_type is None and r.display_value is None


def test_every_row_has_one_first_part_and_reason_rule(result):
    ids = sorted(rid for rid, part in result if part == 0)
    assert ids == sorted(rid for rid, _, _ in CASES)
    for r in result.values():
        assert (r.mod_reason is None) == (r.status == "passed")


def test_range_options(spark, units):
    rows = [(1, SIZE, "5-10 mm"), (2, SIZE, "5 to 10 mm")]
    dash = CleanOptions(range_separators=("to", "-"))
    out = {r.row_id: r for r in clean_attributes(attribute_frame(spark, rows), units, dash).collect()}
    assert out[1].display_value == "5 mm to 10 mm"
    joiner = CleanOptions(unit_joiner=True)
    out = {r.row_id: r for r in clean_attributes(attribute_frame(spark, rows), units, joiner).collect()}
    assert out[2].display_value == "5-10 mm"


def test_step_metrics_lists_every_step(result, spark, units):
    res = clean_attributes(attribute_frame(spark, CASES), units)
    m = {r.step: r for r in step_metrics(res).collect()}
    assert list(m) == ["text", "quantity", "thread", "dimension", "range"] or set(m) == {
        "text", "quantity", "thread", "dimension", "range"}
    assert m["text"].rows_in == len(CASES)
    assert m["range"].remaining == 12
    taken = res.where((F.col("part_index") == 0) & (F.col("step") == "quantity")).count()
    assert m["quantity"].rows_in - m["quantity"].remaining == taken
