"""Column functions compared with Python's own rounding, fractions and title case."""

from __future__ import annotations

import re
from fractions import Fraction

from pyspark.sql import functions as F

from specnorm.functions.numbers import with_fraction_text, with_round4_text
from specnorm.functions.text import has_long_segment, remove_guard, strip, title_case
from specnorm.operators.cleaners import clean_attributes, spread
from tests.conftest import attribute_frame


def _py_round4(v: float) -> str:
    r = round(v, 4)
    text = f"{r:.4f}".rstrip("0").rstrip(".")
    return text


def test_round4_matches_python(spark):
    vals = [i / 100000 for i in range(0, 200001, 13)] + [0.00005, 0.12345, 1 / 32, 1250.5, 1e7]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.x: r.t for r in with_round4_text(df, "x", "t").collect()}
    bad = [(v, got[v], _py_round4(v)) for v in vals if got[v] != _py_round4(v)]
    assert not bad, bad[:5]


def test_fraction_matches_limit_denominator(spark):
    vals = [i / 10000 for i in range(0, 200001, 11)] + [0.05, 1.3875, 5 / 16, 1 / 32, 1.5, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.x: r.f for r in with_fraction_text(df, "x", "f").collect()}

    def py(v):
        if v == int(v):
            return str(int(v))
        fr = Fraction(v).limit_denominator(10)
        return f"{fr.numerator}/{fr.denominator}"

    bad = [(v, got[v], py(v)) for v in vals if got[v] != py(v)]
    assert not bad, bad[:5]


def test_title_case_matches_str_title(spark):
    words = ["zinc-plated", "o'ring", "grade 8", "3/4in hex", "élan vital", "a,b", "x2y",
             "  brass  ", "black-oxide/zinc", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.t for r in df.select(title_case(F.col("w")).alias("t")).collect()]
    assert got == [w.title() for w in words]


def test_results_do_not_depend_on_partitioning(spark, units):
    # Made-up rows for the test: a mix of every step, repeated under new ids.
    base = [(i, "size", v) for i, v in enumerate(
        ["5 to 10 mm", "1 1/2\"", "red,blue", "10 x 20 cm", "50%", None, "5 MM"])]
    rows = base + [(100 + i, n, v) for i, n, v in base]
    df = attribute_frame(spark, rows)
    one = clean_attributes(df.coalesce(1), units).drop("row_id").collect()
    many = clean_attributes(df.repartition(5), units).drop("row_id").collect()
    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    assert sorted(one, key=key) == sorted(many, key=key)


def test_cascade_plan_has_no_python_and_no_shuffle_of_the_table(spark, units):
    df = attribute_frame(spark, [(1, "size", "5 mm")])
    out = clean_attributes(df, units)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # The only exchanges belong to resolving the small dictionary and the spread
    # of a tiny input; hash partitioning of the attribute rows never appears.
    assert "hashpartitioning(row_id" not in plan


def test_every_generated_method_of_cleaning_is_short_enough_to_compile(spark, units):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = clean_attributes(attribute_frame(spark, [(1, "Length", "5 mm")]), units)._jdf.queryExecution()
        code = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_strips_white_space_and_guard_prefix(spark):
    blanks = "".join(chr(i) for i in range(0x3100) if chr(i).isspace())
    texts = [f"{blanks}a{blanks}b{blanks}", blanks, "", "a", "\u200bx\u180e", None, "rp_1", "Rp_rp_1", "rp-1", "rp", "RP_"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", strip(F.col("t")), remove_guard(F.col("t")))
    want = [(i, t and t.strip(), t and re.sub(r"\A(?i:rp_)", "", t)) for i, t in enumerate(texts)]
    assert sorted(tuple(r) for r in frame.collect()) == want


def test_cleaning_casts_no_empty_text_to_a_number(spark, units):
    plan = clean_attributes(attribute_frame(spark, [(1, "Length", "5 mm")]), units)._jdf.queryExecution().analyzed().toString()
    assert "try_cast(" in plan and not re.search(r"try_cast\(_q\d_", plan)


def test_cleaning_leaves_generated_code_only_to_print(spark, units):
    plan = clean_attributes(attribute_frame(spark, [(1, "Length", "5 mm")]), units)._jdf.queryExecution().executedPlan().toString()
    assert sum("lambdafunction" in node for node in plan.split("+- ")) == 1


def test_a_middling_input_is_dealt_out_evenly(spark):
    def plan(rows):
        return spread(spark.range(rows))._jdf.queryExecution().optimizedPlan().toString()

    assert "Repartition 96," in plan(100_000_000) and "Repartition" not in plan(1_000_000_000)


def test_segments_with_many_words(spark):
    texts = ["a b c d", "a b c,d", "a, b\u2003c\td e ,f", ",,", "", " a b  c ", "a,b c d e,f", "x" * 20_000 + " a b", "\na\nb\nc\nd"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", has_long_segment(F.col("t"), 4))
    assert sorted(tuple(r) for r in frame.collect()) == [(i, any(len(s.split()) > 3 for s in t.split(","))) for i, t in enumerate(texts)]


def test_title_case_keeps_what_follows_letters(spark):
    texts = ["zinc-plated  o'ring", "a1b 2c_d", "x \u2177y", "x\u2177 y", "\u24d0b !\u24d0", "\u00e9t\u00e9 - \u00fcber", "a ", " a"]

    def title(text):
        return "".join(run[0].upper() + run[1:].lower() for run in re.findall(r"[^\W\d_\u2177]+|[\W\d_\u2177]+", text))

    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", title_case(F.col("t")))
    assert sorted(tuple(r) for r in frame.collect()) == [(i, title(t)) for i, t in enumerate(texts)]
