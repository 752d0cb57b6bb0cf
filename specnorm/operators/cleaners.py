"""The five cleaners, their component operators, and the cascade.

Each stand-alone cleaner is the engine run with that single step; the cascade
runs all steps in order so every row is taken by the first gate that fits.
Component operators (extraction, evaluation, unit lookup, rendering) expose
the engine's intermediate columns for one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions import grammar as G
from ..functions.numbers import plain_digits, with_fraction_text
from ..functions.text import strip
from ..schema import MOD, NO_DISPLAY, NO_STEP, PASSED, STEPS, UNIT_MISMATCH
from .engine import CleanOptions, apply_gates, build_parts, evaluate_endpoints, run_engine
from .prepare import prepare_attributes
from .units import checked_lookup

RESULT_ORDER = ["row_id", "part_index"]


def _opts(opts: CleanOptions | None, **overrides) -> CleanOptions:
    base = opts or CleanOptions()
    fields = {"steps": base.steps, "dimension_separators": base.dimension_separators,
              "range_separators": base.range_separators, "unit_joiner": base.unit_joiner,
              "max_denominator": base.max_denominator}
    fields.update(overrides)
    return CleanOptions(**fields)


# Estimated size up to which an input is dealt out evenly before it is cleaned, and the largest size of a part.
SPREAD_BYTES = 2 << 30
PART_BYTES = 8 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a small or middling input evenly over all task slots.

    Cleaning is CPU-bound per row.  A file that can't be split would leave most cores idle,
    and files read in about as many tasks as there are cores leave most of them idle
    while the last task runs.  Moving the rows costs a small part of cleaning them.  A larger
    table is read in many tasks anyway and never shuffled.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    slots = df.sparkSession.sparkContext.defaultParallelism
    rounds = size // (PART_BYTES * slots) + 1
    return df.repartition(slots * rounds) if size <= SPREAD_BYTES else df


def clean_attributes(attributes: DataFrame, units: DataFrame,
                     opts: CleanOptions | None = None, prepared: bool = False) -> DataFrame:
    """Normalise every attribute row through the first cleaner whose gate takes it.

    ``attributes`` is a raw attribute table (or an earlier export); it is
    prepared first unless ``prepared`` is set.  ``units`` is the raw unit
    dictionary.  Returns the result table: one row per untaken or text or
    quantity or range row, one per thread or dimension part, each with
    ``step`` and ``status`` (passed, mod or remain).
    """
    rows = attributes if prepared else prepare_attributes(spread(attributes))
    return run_engine(rows, checked_lookup(units), _opts(opts), lookup_checked=True)


def run_single_step(attributes: DataFrame, units: DataFrame, step: str,
                    opts: CleanOptions | None = None, keep_internal: bool = False) -> DataFrame:
    """The engine with one step only; returns only the rows that step took."""
    return run_steps(attributes, units, (step,), opts, keep_internal).where(
        F.col("_step" if keep_internal else "step") == step)


def run_steps(attributes: DataFrame, units: DataFrame, steps: tuple[str, ...],
              opts: CleanOptions | None = None, keep_internal: bool = False) -> DataFrame:
    """The engine with the given steps, in that order, over every prepared row."""
    return run_engine(prepare_attributes(spread(attributes)), checked_lookup(units),
                      _opts(opts, steps=steps), keep_internal=keep_internal, lookup_checked=True)


def _parsed(attributes: DataFrame, step: str, opts: CleanOptions | None = None) -> DataFrame:
    """Gated, split and evaluated rows for one step, before any unit lookup."""
    o = _opts(opts, steps=(step,))
    return evaluate_endpoints(build_parts(apply_gates(prepare_attributes(spread(attributes)), o)))


def classify_text(attributes: DataFrame) -> DataFrame:
    """Tag word-like values as categorical, categorical2 (a list) or varchar."""
    empty_units = attributes.sparkSession.createDataFrame(
        [], "units string, display string, type string, space string, separator string, "
            "range string")
    out = run_single_step(attributes, empty_units, "text")
    return out.select("row_id", "attribute_value", "data_type", "value1", "display_value")


def clean_quantities(attributes: DataFrame, units: DataFrame,
                     opts: CleanOptions | None = None) -> DataFrame:
    """Clean values that are one written quantity into canonical unit and value."""
    out = run_single_step(attributes, units, "quantity", opts)
    return out.select("row_id", "ext_pid", "l3_name", "attribute_name", "attribute_value",
                      "data_type", "polarity1", "value1", "unit1", "display_value",
                      "mod_reason", "status", "magnitude1")


def clean_threads(attributes: DataFrame, units: DataFrame,
                  opts: CleanOptions | None = None) -> DataFrame:
    """Split thread sizes into a diameter part and a threads-per-inch or pitch part."""
    out = run_single_step(attributes, units, "thread", opts)
    return out.select("row_id", "part_index", "ext_pid", "attribute_value", "data_type",
                      "key_value", "child_attribute", "polarity1", "value1", "unit1",
                      "display_value", "mod_reason", "status", "magnitude1")


def clean_dimensions(attributes: DataFrame, units: DataFrame,
                     opts: CleanOptions | None = None) -> DataFrame:
    """One cleaned quantity row per component of a 2- or 3-part dimension."""
    out = run_single_step(attributes, units, "dimension", opts)
    return out.select("row_id", "part_index", "attribute_value", "data_type", "key_value",
                      "polarity1", "value1", "unit1", "display_value", "mod_reason", "status",
                      "magnitude1")


def clean_ranges(attributes: DataFrame, units: DataFrame,
                 opts: CleanOptions | None = None) -> DataFrame:
    """One range1 row per ``A to B`` value: validated endpoints and display, or a reject."""
    out = run_single_step(attributes, units, "range", opts)
    return out.select("row_id", "attribute_value", "data_type", "key_value", "polarity1",
                      "value1", "unit1", "polarity2", "value2", "unit2", "display_value",
                      "mod_reason", "status", "magnitude1", "magnitude2")


def review_queue(results: DataFrame) -> DataFrame:
    """Every rejected result row, with its reason; unprocessed rows are left out."""
    return results.where(F.col("status") == MOD)


def step_count_columns(steps: list[str] | None = None) -> list[Column]:
    """Aggregates that count, per step, the rows taken (part 0), passed and mod rows."""
    aggs = []
    for name in list(steps or STEPS) + [NO_STEP]:
        here = F.col("step") == name
        aggs += [F.count_if(here & (F.col("part_index") == 0)).alias(f"taken_{name}"),
                 F.count_if(here & (F.col("status") == PASSED)).alias(f"passed_{name}"),
                 F.count_if(here & (F.col("status") == MOD)).alias(f"mod_{name}")]
    return aggs


def step_counts(results: DataFrame, steps: list[str] | None = None,
                by: list[str] | None = None, seen: Observation | None = None) -> DataFrame:
    """Per-step counts as columns: rows taken (part 0), passed and mod rows.

    One aggregation with partial combine per task; also valid on a stream.
    ``seen`` holds the counts of all rows if they were taken while the rows
    were written; ``results`` are not read then.
    """
    if seen is not None:
        return results.sparkSession.range(1).select(*[F.lit(n).cast("long").alias(c) for c, n in seen.get.items()])
    return results.groupBy(*(by or [])).agg(*step_count_columns(steps))


def step_metrics_from_counts(counts: DataFrame, steps: list[str] | None = None,
                             by: list[str] | None = None) -> DataFrame:
    """Five rows per count row: rows in, passed, mod and remaining of each step in order."""
    steps = list(steps or STEPS)
    total = sum((F.col(f"taken_{n}") for n in steps + [NO_STEP]), F.lit(0))
    rows = []
    before = F.lit(0)
    for i, name in enumerate(steps):
        rows_in = total - before
        rows.append(F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"),
                             rows_in.cast("long").alias("rows_in"),
                             F.col(f"passed_{name}").cast("long").alias("passed"),
                             F.col(f"mod_{name}").cast("long").alias("mod"),
                             (rows_in - F.col(f"taken_{name}")).cast("long").alias("remaining")))
        before = before + F.col(f"taken_{name}")
    return counts.select(*(by or []), F.inline(F.array(*rows)))


def step_metrics(results: DataFrame, steps: list[str] | None = None,
                 by: list[str] | None = None, seen: Observation | None = None) -> DataFrame:
    """Rows reaching, passed, rejected and handed on by each step, in cascade order.

    ``rows_in`` and ``remaining`` count input rows (part 0); ``passed`` and
    ``mod`` count result rows, every part included.  One aggregation gives the
    per-step counts as columns, and the step rows are generated from it, so
    every step is listed even when nothing reached it.  For ``seen``, see ``step_counts``.
    """
    return step_metrics_from_counts(step_counts(results, steps, by, seen), steps, by)


def extract_quantities(attributes: DataFrame) -> DataFrame:
    """Sign, number text and unit text of every value that is one written quantity.

    One row per input row; ``matched`` is false (and the parts null) for null,
    overlong or non-matching values.
    """
    d = _parsed(attributes, "quantity")
    hit = F.col("_step") == "quantity"
    return d.select("row_id", hit.alias("matched"),
                    F.when(hit, F.col("_sign1")).alias("sign"),
                    F.when(hit, F.col("_q1_number")).alias("number"),
                    F.when(hit, F.col("_written1")).alias("unit"))


def evaluate_quantities(attributes: DataFrame) -> DataFrame:
    """Kind, unsigned four-decimal magnitude and zero-denominator error of each quantity."""
    d = _parsed(attributes, "quantity").where(F.col("_step") == "quantity")
    return d.select("row_id", F.col("_kind1").alias("kind"),
                    F.col("_val1").cast("double").alias("magnitude"),
                    F.col("_err1").alias("error"))


def format_magnitudes(attributes: DataFrame) -> DataFrame:
    """Each evaluated magnitude printed at four decimals without trailing zeros."""
    # A matched quantity has a magnitude exactly when it has no number error;
    # filtering on the error keeps the rounding stages out of the predicate.
    d = _parsed(attributes, "quantity").where(
        (F.col("_step") == "quantity") & F.col("_err1").isNull())
    return d.select("row_id", F.col("_val1").cast("double").alias("magnitude"),
                    plain_digits(F.col("_val1")).alias("text"))


def standardize_units(attributes: DataFrame, units: DataFrame) -> DataFrame:
    """Canonical unit of each quantity's written unit; unknown spellings kept and flagged."""
    d = run_single_step(attributes, units, "quantity", keep_internal=True)
    return d.select("row_id", F.col("_written1").alias("written"),
                    F.when(F.col("_known1"), F.col("_canon1")).otherwise(F.col("_written1"))
                    .alias("unit"),
                    F.col("_known1").alias("known"))


def unknown_units(attributes: DataFrame, units: DataFrame) -> DataFrame:
    """Quantity rows whose written unit is in neither column of the dictionary."""
    d = run_single_step(attributes, units, "quantity", keep_internal=True)
    return d.where(~F.col("_known1")).select(
        "row_id", "l3_name", "attribute_name", F.col("_v").alias("attribute_value"),
        F.col("_written1").alias("written"))


def _thread_token(pattern: str) -> Column:
    """Text of the first QTY inside a thread pattern, trimmed."""
    return strip(F.regexp_extract(F.col("_s"), pattern, 1))


def split_imperial_threads(attributes: DataFrame) -> DataFrame:
    """Imperial thread sizes (``#10-32``) as a diameter token and a threads-per-inch token."""
    d = _parsed(attributes, "thread").where(
        (F.col("_step") == "thread") & F.col("_rec").startswith("I"))
    qty = f"(?i)^#?({G.qty_pattern()}){G.WS}*-{G.WS}*[0-9]+\\z"
    return d.select("row_id", "part_index", "child_attribute",
                    F.when(F.col("part_index") == 0, _thread_token(qty))
                    .otherwise(F.col("_q1_number")).alias("token"),
                    F.col("_s").startswith("#").alias("gauge"))


def split_metric_threads(attributes: DataFrame) -> DataFrame:
    """Metric thread sizes (``M12 x 1.5``) as a diameter token and a pitch token."""
    d = _parsed(attributes, "thread").where(
        (F.col("_step") == "thread") & F.col("_rec").startswith("M"))
    qty = G.metric_thread_pattern().replace("(?i)^m", "(?i)^m(", 1)
    qty = qty.replace(G.qty_pattern(), G.qty_pattern() + ")", 1)
    return d.select("row_id", "part_index", "child_attribute",
                    F.when(F.col("part_index") == 0, _thread_token(qty))
                    .otherwise(F.col("_q1_number")).alias("token"))


def extract_ranges(attributes: DataFrame, units: DataFrame,
                   opts: CleanOptions | None = None) -> DataFrame:
    """Both endpoints of ``A to B`` values, each cleaned as a quantity, before validation."""
    d = run_single_step(attributes, units, "range", opts, keep_internal=True)
    return d.select("row_id",
                    F.col("_esign1").alias("polarity1"), plain_digits(F.col("_eval1")).alias("value1"),
                    F.col("_eunit1").alias("unit1"), F.col("_eerr1").alias("error1"),
                    F.col("_esign2").alias("polarity2"), plain_digits(F.col("_eval2")).alias("value2"),
                    F.col("_eunit2").alias("unit2"), F.col("_eerr2").alias("error2"))


def validate_ranges(attributes: DataFrame, units: DataFrame,
                    opts: CleanOptions | None = None) -> DataFrame:
    """Swap plus-to-minus ranges, share a missing unit, reject differing units."""
    d = run_single_step(attributes, units, "range", opts, keep_internal=True)
    d = d.where(F.col("_rerr").isNull())
    bad = F.col("_reason") == UNIT_MISMATCH
    return d.select("row_id", F.col("_p1").alias("polarity1"), plain_digits(F.col("_x1")).alias("value1"),
                    F.col("_u1").alias("unit1"), F.col("_p2").alias("polarity2"),
                    plain_digits(F.col("_x2")).alias("value2"), F.col("_u2").alias("unit2"),
                    F.when(bad, F.lit(MOD)).otherwise(F.lit(PASSED)).alias("status"),
                    F.when(bad, F.col("_reason")).alias("mod_reason"))


def attach_unit_metadata(attributes: DataFrame, units: DataFrame,
                         opts: CleanOptions | None = None) -> DataFrame:
    """Display rules (fraction style, blank) of each passed numeric row's unit."""
    d = run_steps(attributes, units, ("quantity", "dimension", "range"), opts, keep_internal=True)
    d = d.where(F.col("_status") == PASSED)
    return d.select("row_id", "part_index", F.col("_u1").alias("unit1"),
                    F.coalesce(F.col("_frac"), F.lit(False)).alias("fraction"),
                    F.coalesce(F.col("_spaced"), F.lit(False)).alias("spaced"))


def render_text(attributes: DataFrame) -> DataFrame:
    """Display strings of text values: title case for categories, lower case for free text."""
    return classify_text(attributes).select("row_id", "data_type", "value1", "display_value")


def render_fractions(attributes: DataFrame, units: DataFrame, max_denominator: int = 10) -> DataFrame:
    """Nearest fraction with a bounded denominator for every passed quantity magnitude."""
    d = clean_quantities(attributes, units).where(
        (F.col("status") == PASSED) & F.col("magnitude1").isNotNull())
    d = with_fraction_text(d, "magnitude1", "fraction_text", max_denominator)
    return d.select("row_id", "magnitude1", plain_digits(F.col("fraction_text")).alias("fraction_text"))


def render_quantities(attributes: DataFrame, units: DataFrame,
                      opts: CleanOptions | None = None) -> DataFrame:
    """Display strings of passed quantities with a unit (single values and dimension parts)."""
    d = run_steps(attributes, units, ("quantity", "dimension"), opts)
    d = d.where((F.col("status") == PASSED) & (F.col("data_type") == "numerical_with_unit"))
    return d.select("row_id", "part_index", "display_value")


def render_ranges(attributes: DataFrame, units: DataFrame,
                  opts: CleanOptions | None = None) -> DataFrame:
    """Display strings of passed ranges."""
    d = clean_ranges(attributes, units, opts).where(F.col("status") == PASSED)
    return d.select("row_id", "display_value")


def build_display(attributes: DataFrame, units: DataFrame,
                  opts: CleanOptions | None = None) -> DataFrame:
    """Display strings of every passed text, quantity, dimension and range row.

    Rows whose display comes out empty become ``mod`` with reason
    ``could not build display_value``.
    """
    d = run_steps(attributes, units, ("text", "quantity", "dimension", "range"), opts)
    d = d.where((F.col("status") == PASSED) | (F.col("mod_reason") == NO_DISPLAY))
    return d.select("row_id", "part_index", "data_type", "attribute_value", "display_value",
                    "status", "mod_reason")
