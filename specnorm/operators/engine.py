"""The cleaning engine shared by the cascade and the stand-alone cleaners.

One narrow pass over the prepared attribute table:

1. **Gates.**  Each step in order tries to take the rows no earlier step took.
   A numeric gate evaluates its regular expression once per row with
   ``regexp_replace``, which packs every capture group into one delimited
   string; a changed string means the value matched.
2. **Parts.**  Each row is exploded over its 1-3 part indexes (a thread gives a
   diameter and a pitch or threads-per-inch part, a dimension two or three
   components, a range one part with two endpoints); each part picks its
   fields out of the packed groups.
3. **Numbers.**  Each endpoint's number text is evaluated, rounded and printed
   (see ``functions.numbers``).
4. **Units.**  Written units are looked up in the resolved dictionary with a
   size-checked broadcast join, once per endpoint.
5. **Outcome.**  Status, reason, result columns and display strings.

The attribute table is never shuffled: every operator here is a projection,
a generator or a broadcast join.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import grammar as G
from ..functions.numbers import (NO_NUMBER, new_method, number_error, number_kind, plain_digits, raw_magnitude, staged,
                                 with_fraction_text, with_round4_text)
from ..functions.text import has_long_segment, strip, title_case, title_case_list, word_count
from ..schema import (INVALID_UNIT, MOD, NO_DISPLAY, NO_STEP, PASSED, REMAIN, RESULT_NAMES,
                      RESULT_TABLE_NAMES, STEPS, UNIT_MISMATCH, UNPROCESSED)
from .units import bounded_broadcast, join_units

MAX_NUMERIC_LENGTH = 200
QTY_N = len(G.QTY_GROUPS)
ENDPOINT_FIELDS = list(G.QTY_GROUPS)

THREAD_DIA = "thread dia."
THREADS_PER_INCH = "threads per inch"
THREAD_PITCH = "thread pitch"


@dataclass(frozen=True)
class CleanOptions:
    """Parameters of the cleaning job.

    ``steps`` sets which cleaners run and in what order; ``dimension_separators``
    and ``range_separators`` are literal joiners (matched ignoring case, longest
    first); ``unit_joiner`` joins range endpoints with the dictionary's ``range``
    text of the first unit instead of ``" to "``; ``max_denominator`` bounds the
    denominators of fraction-style displays.
    """

    steps: tuple[str, ...] = tuple(STEPS)
    dimension_separators: tuple[str, ...] = ("x", "×", "X")
    range_separators: tuple[str, ...] = ("to",)
    unit_joiner: bool = False
    max_denominator: int = 10
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        unknown = [s for s in self.steps if s not in STEPS]
        if unknown or len(set(self.steps)) != len(self.steps):
            raise ValueError(f"steps must be distinct names among {STEPS}, got {list(self.steps)}")


def _ep(k: str, i: int) -> str:
    """Internal column of endpoint ``i``'s field ``k``."""
    return f"_q{i}_{k}"


def _pack(tag: str, n_groups: int) -> str:
    """Replacement text that packs groups 1..n after a one-letter tag."""
    return tag + "".join(f"{G.PACK}${i}" for i in range(1, n_groups + 1))


def _gate_alternatives(step: str, opts: CleanOptions) -> list[tuple[str, str, str, Column | None]]:
    """(source column, pattern, replacement, extra condition) tried in order."""
    short = F.length(F.col("_v")) <= MAX_NUMERIC_LENGTH
    if step == "quantity":
        return [("_v", G.quantity_value_pattern(), _pack("Q", QTY_N), short)]
    if step == "thread":
        named = F.col("attribute_name").rlike(f"(?i){G.THREAD_NAME}")
        return [("_s", G.imperial_thread_pattern(), _pack("I", QTY_N + 1), short & named),
                ("_s", G.metric_thread_pattern(), _pack("M", QTY_N + 4), short & named)]
    if step == "dimension":
        return [("_s", G.dimension_pattern(list(opts.dimension_separators)),
                 _pack("D", 3 * (QTY_N + 1)), short)]
    if step == "range":
        return [("_s", G.range_pattern(list(opts.range_separators)),
                 _pack("R", 2 * (QTY_N + 1)), short)]
    raise ValueError(step)


def text_gate() -> Column:
    """Words rather than numbers: not null, not blank, no digit or letter first."""
    return (F.col("_v").isNotNull() & (F.col("_s") != "")
            & F.col("_s").rlike(G.TEXT_GATE))


def apply_gates(prepared: DataFrame, opts: CleanOptions) -> DataFrame:
    """Add ``_v``, ``_s``, ``_step`` (first step whose gate takes the row) and ``_rec``.

    ``_step`` is one ordered ``CASE`` of pattern tests, so a row stops at the
    first gate that takes it.  ``_rec`` then runs only the chosen step's
    pattern once more, packing its capture groups.
    """
    df = prepared.drop(*[c for c in RESULT_NAMES if c in prepared.columns])
    df = df.withColumns({"_v": F.col("attribute_value"),
                         "_s": strip(F.col("attribute_value"))})
    step_expr = None
    rec_expr = None
    for step in opts.steps:
        if step == "text":
            cond = text_gate()
        else:
            alts = _gate_alternatives(step, opts)
            cond = alts[0][3] & functools.reduce(
                lambda acc, alt: acc | F.col(alt[0]).rlike(alt[1]), alts[1:],
                F.col(alts[0][0]).rlike(alts[0][1]))
            packed = None
            for src, pattern, repl, _ in reversed(alts):
                rep = F.regexp_replace(F.col(src), pattern, repl)
                packed = rep if packed is None else F.when(F.col(src).rlike(pattern), rep).otherwise(packed)
            rec_expr = (F.when(F.col("_step") == step, packed) if rec_expr is None
                        else rec_expr.when(F.col("_step") == step, packed))
        step_expr = (F.when(cond, F.lit(step)) if step_expr is None
                     else step_expr.when(cond, F.lit(step)))
    df = df.withColumn("_step", step_expr.otherwise(F.lit(NO_STEP)) if step_expr is not None
                       else F.lit(NO_STEP))
    return df.withColumn("_rec", rec_expr if rec_expr is not None else F.lit(None).cast("string"))


def _g(i: int | Column) -> Column:
    """Packed group ``i`` (0 is the tag)."""
    return F.get(F.col("_g"), i)


def build_parts(gated: DataFrame) -> DataFrame:
    """Expand each row into its parts: 1 row, or 2-3 for threads and dimensions.

    The packed groups are split once; each row is exploded over its part
    indexes, and every part picks its fields from the packed groups by index.
    """
    q = QTY_N
    d = q + 1
    step = F.col("_step")
    df = gated.withColumn("_g", F.split(F.col("_rec"), G.PACK, -1))
    n_parts = (F.when(step == "thread", 2)
               .when((step == "dimension") & (_g(2 * d + 1) != ""), 3)
               .when(step == "dimension", 2).otherwise(1))
    df = df.withColumn("_n", n_parts)
    cols = [c for c in df.columns if c != "_n"]
    df = df.select(*cols, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("part_index"))
    pi = F.col("part_index")
    # First packed group of endpoint 1, for every part that is a plain QTY.
    base1 = (F.when(step == "quantity", 1)
             .when((step == "thread") & (pi == 0), 1)
             .when(step == "dimension", pi * d + 2)
             .when(step == "range", 2))
    df = df.withColumns({"_b1": base1, "_tp": (step == "thread") & (pi == 1),
                         "_imp": F.substring(F.col("_rec"), 1, 1) == "I"})
    tp, imp = F.col("_tp"), F.col("_imp")
    # Second thread part: digits after the hyphen, or the metric pitch
    # (whole text, numerator, denominator, decimal at q+1..q+4).
    p_whole, p_num, p_den, p_dec = _g(q + 1), _g(q + 2), _g(q + 3), _g(q + 4)
    empty = F.lit("")
    second = {k: empty for k in ENDPOINT_FIELDS}
    second["number"] = p_whole
    second["decimal"] = F.when(imp, p_whole).otherwise(p_dec)
    second["simple_num"] = F.when(~imp, p_num).otherwise(empty)
    second["simple_den"] = F.when(~imp, p_den).otherwise(empty)
    fields = {}
    for j, k in enumerate(ENDPOINT_FIELDS):
        fields[_ep(k, 1)] = F.when(tp, second[k]).otherwise(_g(F.col("_b1") + j))
        fields[_ep(k, 2)] = F.when(step == "range", _g(d + 2 + j))
    fields["bad_number"] = tp & ~imp & (p_num == "") & (p_dec == "")
    fields["child_attribute"] = F.when(step == "thread", F.when(pi == 0, F.lit(THREAD_DIA))
                                       .when(imp, F.lit(THREADS_PER_INCH))
                                       .otherwise(F.lit(THREAD_PITCH)))
    df = df.withColumns(fields)
    return df.drop("_g", "_b1", "_tp", "_imp").withColumn("part_index", pi.cast("int"))


def evaluate_endpoints(parts: DataFrame) -> DataFrame:
    """Kind, error, rounded text and written unit of both endpoints."""
    def ep(i: int) -> dict[str, Column]:
        c = {k: F.nullif(F.col(_ep(k, i)), F.lit("")) for k in ENDPOINT_FIELDS}
        kind = number_kind(F.col(_ep("mixed_whole", i)), F.col(_ep("simple_num", i)),
                           F.col(_ep("decimal", i)))
        return {
            f"_kind{i}": kind,
            f"_sign{i}": c["sign"],
            f"_written{i}": F.nullif(strip(c["unit"]), F.lit("")),
        }

    df = parts.withColumns({**ep(1), **ep(2)})
    for i in (1, 2):
        df = new_method(df)
        k = F.col(f"_kind{i}")
        args = [F.col(_ep(n, i)) for n in ("mixed_whole", "mixed_num", "mixed_den",
                                            "simple_num", "simple_den", "decimal")]
        df = df.withColumns({
            f"_err{i}": number_error(k, args[2], args[4]),
            f"_rawmag{i}": raw_magnitude(k, *args),
        })
        df = with_round4_text(df, f"_rawmag{i}", f"_val{i}")
    df = new_method(df)
    drop = [_ep(k, i) for i in (1, 2) for k in ENDPOINT_FIELDS if k not in ("number",)]
    return df.drop(*drop, "_rawmag1", "_rawmag2")


def _endpoint_outcome(i: int) -> dict[str, Column]:
    """Reason, value text and unit of one endpoint as a quantity cleaner gives them."""
    bad = F.col("bad_number") if i == 1 else F.lit(False)
    err = F.col(f"_err{i}")
    known = F.col(f"_known{i}")
    return {
        f"_eerr{i}": (F.when(bad, F.lit(NO_NUMBER)).when(err.isNotNull(), err)
                      .when(~known, F.lit(INVALID_UNIT))),
        f"_eval{i}": F.when(~bad & err.isNull(), F.col(f"_val{i}")),
        f"_eunit{i}": (F.when(bad, F.lit(None).cast("string"))
                       .when(err.isNotNull() | ~known, F.col(f"_written{i}"))
                       .otherwise(F.col(f"_canon{i}"))),
        f"_esign{i}": F.when(~bad, F.col(f"_sign{i}")),
    }


def resolve_outcome(df: DataFrame, opts: CleanOptions) -> DataFrame:
    """Status, reason and result values of every part before display."""
    step = F.col("_step")
    df = df.withColumns({**_endpoint_outcome(1), **_endpoint_outcome(2)})
    rng_err = F.coalesce(F.col("_eerr1"), F.col("_eerr2"))
    swap = (step == "range") & rng_err.isNull() & (F.col("_sign1") == "+") & (F.col("_sign2") == "-")
    df = df.withColumns({"_rerr": rng_err, "_swap": swap})

    def sw(a: str, b: str) -> Column:
        return F.when(F.col("_swap"), F.col(b)).otherwise(F.col(a))

    df = df.withColumns({
        "_p1": sw("_esign1", "_esign2"), "_p2": sw("_esign2", "_esign1"),
        "_x1": sw("_eval1", "_eval2"), "_x2": sw("_eval2", "_eval1"),
    })
    fill = (step == "range") & F.col("_rerr").isNull()
    df = df.withColumns({
        "_u1": F.when(fill, F.coalesce("_eunit1", "_eunit2")).otherwise(F.col("_eunit1")),
        "_u2": F.when(fill, F.coalesce("_eunit2", "_eunit1")).otherwise(F.col("_eunit2")),
        # Display rules follow the first unit, borrowed from the second endpoint if need be.
        "_frac": F.when(F.col("_canon1").isNotNull(), F.col("_frac1"))
                  .when(fill, F.col("_frac2")),
        "_spaced": F.when(F.col("_canon1").isNotNull(), F.col("_spaced1"))
                    .when(fill, F.col("_spaced2")),
        "_joiner": F.when(F.col("_canon1").isNotNull(), F.col("_joiner1"))
                    .when(fill, F.col("_joiner2")),
    })
    mismatch = (F.col("_u1").isNotNull() & F.col("_u2").isNotNull()
                & (F.lower(F.col("_u1")) != F.lower(F.col("_u2"))))
    reason = (F.when(step == "text", F.lit(None).cast("string"))
              .when(step == NO_STEP, F.lit(UNPROCESSED))
              .when(step == "range", F.when(F.col("_rerr").isNotNull(), F.col("_rerr"))
                    .when(mismatch, F.lit(UNIT_MISMATCH)))
              .otherwise(F.col("_eerr1")))
    has_unit = F.col("_written1").isNotNull()
    data_type = (F.when(step == "text", F.when(
                    F.col("_v").contains(","),
                    F.when(has_long_segment(F.col("_v"), 4), "varchar").otherwise("categorical2"))
                    .when(word_count(F.col("_v")) > 3, "varchar").otherwise("categorical"))
                 .when(step == "range", F.lit("range1"))
                 .when(step.isin("quantity", "thread", "dimension") & ~F.col("bad_number"),
                       F.when(has_unit, "numerical_with_unit").otherwise("numerical_without_unit")))
    return df.withColumns({"_reason": reason, "data_type": data_type})


def _render_endpoint(sign: Column, number: Column, unit: Column, spaced: Column) -> Column:
    """Sign, number, a blank when spaced, then the unit; no unit gives sign and number."""
    pol = F.when(sign.isin("+", "-"), sign).otherwise(F.lit(""))
    body = F.concat(pol, F.coalesce(number, F.lit("")))
    return F.when(unit.isNull() | (unit == ""), body).otherwise(
        F.concat(body, F.when(spaced, F.lit(" ")).otherwise(F.lit("")), unit))


def judge(df: DataFrame) -> DataFrame:
    """The final status and reason of every part."""
    pre_passed = F.col("_reason").isNull() & (F.col("_step") != NO_STEP)
    # The display is empty exactly when the text it is built from is empty:
    # quantities with a unit and ranges always print a unit or a joiner, and
    # every other type prints the value itself, lower- or title-cased.  Testing
    # the source rather than the rendered string keeps status cheap, so filters
    # on it do not drag the whole rendering along.
    built_empty = (pre_passed & (F.col("_step") != "thread")
                   & ~F.col("data_type").isin("numerical_with_unit", "range1")
                   & (F.col("_v").isNull() | (F.col("_v") == "")))
    return df.withColumns({
        "_reason": F.when(built_empty, F.lit(NO_DISPLAY)).otherwise(F.col("_reason")),
        "_status": (F.when(F.col("_step") == NO_STEP, F.lit(REMAIN))
                    .when(pre_passed & ~built_empty, F.lit(PASSED)).otherwise(F.lit(MOD))),
    })


def render(df: DataFrame, opts: CleanOptions) -> DataFrame:
    """Display strings of passed parts."""
    frac = F.coalesce(F.col("_frac"), F.lit(False))
    spaced = F.coalesce(F.col("_spaced"), F.lit(False))
    df = df.withColumns({
        "_m1": F.when(F.col("_step") != "text", F.col("_x1").cast("double")),
        "_m2": F.when(F.col("_step") == "range", F.col("_x2").cast("double")),
    })
    df = df.withColumns({"_fm1": F.when(frac, F.col("_m1")), "_fm2": F.when(frac, F.col("_m2"))})
    df = with_fraction_text(new_method(df), "_fm1", "_ft1", opts.max_denominator)
    df = with_fraction_text(new_method(df), "_fm2", "_ft2", opts.max_denominator)
    n1 = plain_digits(F.when(frac, F.col("_ft1")).otherwise(F.col("_x1")))
    n2 = plain_digits(F.when(frac, F.col("_ft2")).otherwise(F.col("_x2")))
    left = _render_endpoint(F.col("_p1"), n1, F.col("_u1"), spaced)
    right = _render_endpoint(F.col("_p2"), n2, F.col("_u2"), spaced)
    if opts.unit_joiner:
        j = F.col("_joiner")
        dash_left = F.concat(F.when(F.col("_p1") == "-", F.lit("-")).otherwise(F.lit("")),
                             F.coalesce(n1, F.lit("")))
        range_text = (F.when(j.isNull(), F.concat(left, F.lit(" to "), right))
                      .when(j == "-", F.concat(dash_left, j, right))
                      .when(j.contains(" "), F.concat(left, j, right))
                      .otherwise(F.concat(left, F.lit(" "), j, F.lit(" "), right)))
    else:
        range_text = F.concat(left, F.lit(" to "), right)
    dt = F.col("data_type")
    display = (F.when(dt == "varchar", F.lower(F.col("_v")))
               .when(dt == "categorical", title_case(F.lower(F.col("_v"))))
               .when(dt == "categorical2", title_case_list(F.lower(F.col("_v"))))
               .when(dt == "numerical_with_unit", _render_endpoint(F.col("_p1"), n1,
                                                                   F.col("_u1"), spaced))
               .when(dt == "range1", range_text)
               .otherwise(F.col("_v")))
    # Printing ends a stage of generated code, so it comes last and only once.
    return df.withColumn("_display", F.when(F.col("_step") == "thread", F.col("_s")).when(F.col("_status") == PASSED, display))


def finish(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project the result table's columns in their fixed order, then ``carry``."""
    step = F.col("_step")
    numeric = step.isin("quantity", "thread", "dimension", "range")
    is_thread = step == "thread"
    gauge = (is_thread & (F.col("part_index") == 0) & (F.col("_status") == PASSED)
             & F.col("_s").startswith("#"))
    cols = {
        "ext_pid": F.col("ext_pid"),
        "l3_name": F.col("l3_name"),
        "attribute_name": F.col("attribute_name"),
        "attribute_value": F.when(is_thread, F.col("_s")).otherwise(F.col("_v")),
        "data_type": F.col("data_type"),
        "key_value": F.when(step.isin("thread", "dimension"), F.col("row_id")),
        "child_attribute": F.when(is_thread, F.col("child_attribute")),
        "polarity1": F.when(gauge, F.lit("#")).when(numeric, F.col("_p1")),
        "value1": F.when(step == "text", F.lower(F.col("_v"))).when(numeric, plain_digits(F.col("_x1"))),
        "unit1": F.when(numeric, F.col("_u1")),
        "polarity2": F.when(step == "range", F.col("_p2")),
        "value2": F.when(step == "range", plain_digits(F.col("_x2"))),
        "unit2": F.when(step == "range", F.col("_u2")),
        "display_value": F.when((F.col("_status") == PASSED) | is_thread, F.col("_display")),
        "mod_reason": F.col("_reason"),
        "row_id": F.col("row_id"),
        "part_index": F.col("part_index"),
        "step": step,
        "status": F.col("_status"),
        "magnitude1": F.when(numeric, F.col("_m1")),
        "magnitude2": F.when(step == "range", F.col("_m2")),
    }
    return df.select(*[cols[n].alias(n) for n in RESULT_TABLE_NAMES], *carry)


def run_engine(prepared: DataFrame, resolved_units: DataFrame, opts: CleanOptions,
               keep_internal: bool = False, carry: tuple[str, ...] = (),
               lookup_checked: bool = False) -> DataFrame:
    """Gate, split, evaluate, look up, judge and render every prepared row.

    With ``keep_internal`` the working columns (``_step``, ``_kind1`` ...) are
    kept for the component operators that report intermediate results;
    ``carry`` names extra input columns passed through to every result row.
    ``lookup_checked`` says ``resolved_units`` already went through
    ``bounded_broadcast``, so repeated runs (one per micro-batch) skip the check.
    """
    df = apply_gates(prepared, opts)
    df = build_parts(df)
    df = evaluate_endpoints(df)
    lookup = resolved_units if lookup_checked else bounded_broadcast(resolved_units)
    df = join_units(df, lookup, "_written1", "1")
    df = join_units(df, lookup, "_written2", "2")
    df = resolve_outcome(df, opts)
    df = render(judge(df), opts)
    return df if keep_internal else finish(df, carry)


__all__ = ["CleanOptions", "run_engine", "apply_gates", "build_parts", "evaluate_endpoints",
           "finish", "staged"]
