"""Reports over cleaned results, compared with a plain count of the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from specnorm.operators.cleaners import step_metrics
from specnorm.operators.prepare import prepare_attributes
from specnorm.plans import batch, jobs
from specnorm.plans import reports as R
from specnorm.plans.batch import cleanup_job
from specnorm.schema import RESULT_TABLE_NAMES


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return jobs.stored_results(spark, data_dir)


@pytest.fixture(scope="module")
def rows(results):
    return results.collect()


def label(text):
    return text and text.lower().strip()


def grouped(rows, *key):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(k(r) if callable(k) else r[k] for k in key)].append(r)
    return groups


def same(frame, want):
    """Equal rows, whatever their order; lists and maps compare by content."""
    def plain(value):
        return tuple(value) if isinstance(value, list) else tuple(sorted(value.items())) if isinstance(value, dict) else value

    found = Counter(tuple(map(plain, r)) for r in frame.collect())
    assert found == Counter(tuple(map(plain, r)) for r in want) and found


def category(r):
    return label(r.l3_name)


def name(r):
    return label(r.attribute_name)


def value(r):
    return -r.magnitude1 if r.polarity1 == "-" else r.magnitude1


def passed(rows, *steps):
    return [r for r in rows if r.status == "passed" and (not steps or r.step in steps)]


def test_reasons(results, rows):
    groups = grouped([r for r in rows if r.status != "passed"], "step", "status", "mod_reason")
    same(R.mod_reason_summary(results), [(*k, len(g), len({r.ext_pid for r in g})) for k, g in groups.items()])


def test_unit_usage(results, rows):
    used = [r for r in passed(rows) if r.unit1 is not None]
    total = {k: len(g) for k, g in grouped(used, category, name).items()}
    same(R.unit_usage_by_category(results), [(*k, len(g), len(g) / total[k[:2]]) for k, g in grouped(used, category, name, "unit1").items()])


def test_conflicting_values(results, rows):
    groups = grouped([r for r in passed(rows) if r.part_index == 0 and r.attribute_name is not None], "ext_pid", name)
    same(R.conflicting_attribute_values(results), [(*k, sorted({r.display_value for r in g}), len(g)) for k, g in groups.items() if len({r.display_value for r in g}) > 1])


def test_repeats_and_spellings_of_raw_rows(spark, data_dir):
    prepared = prepare_attributes(jobs.attributes(spark, data_dir))
    raw = prepared.collect()
    groups = grouped(raw, "ext_pid", "l3_name", "attribute_name", "attribute_value")
    same(R.duplicate_attribute_rows(prepared), [(*k, len(g), min(r.row_id for r in g), sorted(r.row_id for r in g)) for k, g in groups.items() if len(g) > 1])
    known = [r for r in raw if r.attribute_value is not None and r.attribute_name is not None and r.attribute_value.isascii()]
    variants = grouped(known, "attribute_name", lambda r: " ".join(r.attribute_value.lower().split()))
    found = R.value_spelling_variants(prepared.where("attribute_value not rlike '[^\\\\x00-\\\\x7F]'"))
    same(found, [(*k, sorted({r.attribute_value for r in g}), len(g)) for k, g in variants.items() if len({r.attribute_value for r in g}) > 1])


def test_statistics_and_outliers(results, rows):
    groups = grouped([r for r in passed(rows, "quantity") if r.magnitude1 is not None], category, name, "unit1")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in R.magnitude_stats_by_attribute(results).collect()}
    assert found == {k: (len(g), min(map(value, g)), max(map(value, g)), pytest.approx(sum(map(value, g)) / len(g))) for k, g in groups.items()}
    want = []
    for k, g in groups.items():
        order = sorted(map(value, g))
        q1, q3 = (order[math.ceil(q * len(g)) - 1] for q in (0.25, 0.75))
        want += [(r.row_id, *k, value(r), q1, q3) for r in g if len(g) >= 4 and not q1 - (q3 - q1) <= value(r) <= q3 + (q3 - q1)]
    same(R.magnitude_outliers(results, min_rows=4, fence=1.0), want)


def test_threads_and_dimensions_on_one_row(results, rows):
    threads = [g for g in grouped([r for r in rows if r.step == "thread"], "row_id").values() if all(r.status == "passed" for r in g)]
    sizes = defaultdict(set)
    for g in threads:
        one, two = sorted(g, key=lambda r: r.part_index)
        sizes[category(one), one.display_value, "pitch" if two.child_attribute == "thread pitch" else "tpi", one.value1, two.value1].add(one.ext_pid)
    same(R.thread_size_catalog(results), [(*k, len(p)) for k, p in sizes.items()])
    want = []
    for (row_id,), g in grouped([r for r in rows if r.step == "dimension"], "row_id").items():
        parts = {r.part_index: (r.value1, r.unit1) for r in g if r.status == "passed"}
        want.append((row_id, g[0].ext_pid, g[0].attribute_value, len(g), *(x for i in range(3) for x in parts.get(i, (None, None))), len(parts) == len(g)))
    same(R.dimension_components_wide(results), want)


def test_products(results, rows):
    numeric = grouped([r for r in rows if r.step in ("quantity", "thread", "dimension", "range")], "ext_pid")
    same(R.product_numeric_profile(results), [
        (*k, len(g), len(passed(g)), len(g) - len(passed(g)), sorted({r.unit1 for r in passed(g)} - {None}), sorted({r.mod_reason for r in g} - {None})) for k, g in numeric.items()])
    sheets = defaultdict(dict)
    for r in sorted(passed(rows), key=lambda r: r.row_id):
        if r.attribute_name is not None:
            suffix = {"thread": f" / {r.child_attribute}", "dimension": f" #{r.part_index + 1}"}.get(r.step, "")
            sheets[r.ext_pid][name(r) + suffix] = r.display_value
    same(R.product_attribute_sheet(results), sheets.items())
    first = grouped([r for r in rows if r.part_index == 0], "ext_pid")
    open_rows = [(k[0], sum(r.status == "mod" for r in g), sum(r.status == "remain" for r in g), len(g)) for k, g in first.items() if len(passed(g)) < len(g)]
    ranked = sorted(open_rows, key=lambda r: (-r[1] - r[2], -r[3], r[0]))[:50]
    same(R.product_review_priority(results, 50), [(*r, i + 1) for i, r in enumerate(ranked)])


def test_units_for_plain_numbers(results, rows):
    quantities = passed(rows, "quantity")
    evidence = {k: Counter(r.unit1 for r in g) for k, g in grouped([r for r in quantities if r.unit1 is not None], category, name).items() if None not in k}
    want = []
    for r in quantities:
        units = evidence.get((category(r), name(r)))
        if r.data_type == "numerical_without_unit" and units:
            best = min(units, key=lambda u: (-units[u], u))
            want.append((r.row_id, r.value1, best, units[best], units[best] / units.total()))
    same(R.infer_missing_units(results), want)


def test_unit_reports_clean_only_what_they_show(spark, data_dir):
    for report in (jobs.infer_missing_units, jobs.unit_spelling_suggestions):
        plan = report(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "display_value" not in plan and "magnitude1" not in plan


def test_cleanup_job_writes_every_row_once(spark, data_dir, rows, tmp_path):
    paths = [jobs.table_path(data_dir, t) for t in ("attribute_values", "unit_dictionary")]
    written = cleanup_job(spark, *paths, str(tmp_path / "out"))
    guarded = {"attribute_value", "value1", "value2", "display_value"}

    def exported(r, c):
        return f"rp_{r[c]}" if c in guarded and r.status != "remain" and r[c] is not None else r[c]

    same(written, [(r.status, *(exported(r, c) for c in RESULT_TABLE_NAMES)) for r in rows])
    assert spark.read.parquet(str(tmp_path / "out" / "step_metrics")).count() == 5
    with pytest.raises(FileExistsError):
        cleanup_job(spark, *paths, str(tmp_path / "out"))


@pytest.mark.parametrize("rows", [
    [(1, "P1", "Bolts", "Size", "10 x 20 x 30 cm"), (2, "P1", "Bolts", "Thread Size", "#10-32"), (3, "P2", None, None, "5 parsecs"),
     (4, "P2", "Bolts", "Color", None), (4, "P2", "Bolts", "Color", "Red"), (5, "P3", "Bolts", "Size", "")],
    [],
])
def test_cleanup_job_counts_its_rows_while_it_writes_them(spark, units, tmp_path, monkeypatch, rows):
    made = []
    monkeypatch.setattr(batch, "step_metrics", lambda *args, **named: made.append(step_metrics(*args, **named)) or made[-1])
    spark.createDataFrame(rows, "row_id long, ext_pid string, l3_name string, attribute_name string, attribute_value string").write.parquet(str(tmp_path / "rows"))
    units.write.parquet(str(tmp_path / "units"))
    written = cleanup_job(spark, str(tmp_path / "rows"), str(tmp_path / "units"), str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out" / "step_metrics"))
    assert sorted(stored.collect()) == sorted(step_metrics(written).collect()) and stored.count() == 5
    assert "FileScan" not in made[0]._jdf.queryExecution().executedPlan().toString()
