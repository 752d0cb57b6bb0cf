"""Unit dictionary: resolution into a lookup table, and lookups against it.

The dictionary is small and does not grow with the catalogue, so lookups are
broadcast hash joins.  The broadcast is taken only after the resolved table's
row count has been checked against a bound; a dictionary above the bound is
joined with an ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import strip
from ..schema import UNIT_COLUMNS
from .prepare import check_columns

# Largest lookup table that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs one small job (it stops after ``max_rows + 1`` rows).  The
    result carries no hint when the table is above the bound, so the join
    falls back to a shuffle join and never ships an unbounded table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checked_lookup(units: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The resolved dictionary, marked for broadcast when provably small.

    Resolution yields at most two rows per raw dictionary row (its spelling
    and its canonical unit), so counting the raw rows bounds the lookup
    without running the resolution twice.
    """
    resolved = resolve_unit_dictionary(units)
    n = units.limit(max_rows + 1).count()
    return F.broadcast(resolved) if 2 * n <= max_rows else resolved


def check_units(units: DataFrame) -> DataFrame:
    """Fail with the missing names unless the six dictionary columns are present."""
    check_columns(units, UNIT_COLUMNS, "unit dictionary")
    return units


def _with_ordinal(units: DataFrame) -> DataFrame:
    """Use ``ordinal`` when present; else order rows by all six columns."""
    if "ordinal" in units.columns:
        return units.withColumn("_ord", F.col("ordinal").cast("long"))
    key = F.struct(*[F.col(c) for c in UNIT_COLUMNS])
    return units.withColumn("_ord", F.dense_rank().over(Window.orderBy(key)).cast("long"))


def resolve_unit_dictionary(units: DataFrame) -> DataFrame:
    """One lookup row per accepted spelling, with its canonical unit's display rules.

    Rows whose trimmed ``units`` or ``display`` is null or blank are dropped.
    A spelling found in ``units`` maps to the ``display`` of its highest-ordinal
    row; a spelling found only as a ``display`` maps to itself.  A canonical
    unit's rules come from its lowest-ordinal row: ``fraction`` when ``type``
    lower-cases to ``fraction``, ``spaced`` when ``space`` trims and lower-cases
    to ``space``, and ``joiner`` the raw ``range`` text.

    Columns: spelling, canonical, fraction, spaced, joiner.
    """
    check_units(units)
    rows = (_with_ordinal(units)
            .select(strip(F.col("units")).alias("units"), strip(F.col("display")).alias("display"),
                    "type", "space", "range", "_ord")
            .where((F.col("units") != "") & (F.col("display") != "")))
    by_units = rows.groupBy(F.col("units").alias("spelling")).agg(
        F.max_by("display", "_ord").alias("canonical"))
    displays = rows.select(F.col("display").alias("spelling")).distinct()
    spellings = (displays.join(by_units, "spelling", "left_anti")
                 .select("spelling", F.col("spelling").alias("canonical"))
                 .unionByName(by_units))
    rules = rows.groupBy(F.col("display").alias("canonical")).agg(
        F.min_by(F.struct("type", "space", "range"), "_ord").alias("r"))
    rules = rules.select(
        "canonical",
        F.coalesce(F.lower(F.col("r.type")) == "fraction", F.lit(False)).alias("fraction"),
        F.coalesce(F.lower(strip(F.col("r.space"))) == "space", F.lit(False)).alias("spaced"),
        F.col("r.range").alias("joiner"))
    return spellings.join(rules, "canonical", "left").select(
        "spelling", "canonical",
        F.coalesce("fraction", F.lit(False)).alias("fraction"),
        F.coalesce("spaced", F.lit(False)).alias("spaced"),
        "joiner")


def unit_lookup(resolved: DataFrame, suffix: str) -> DataFrame:
    """The resolved dictionary with columns renamed for one endpoint, ready to join.

    A broadcast hint on ``resolved`` (see ``bounded_broadcast``) carries over.
    """
    return (resolved.select(
        F.col("spelling").alias(f"_sp{suffix}"),
        F.col("canonical").alias(f"_canon{suffix}"),
        F.col("fraction").alias(f"_frac{suffix}"),
        F.col("spaced").alias(f"_spaced{suffix}"),
        F.col("joiner").alias(f"_joiner{suffix}"),
    ))


def join_units(df: DataFrame, resolved: DataFrame, written: str, suffix: str) -> DataFrame:
    """Left-join the lookup on the exact written spelling; never adds or drops rows.

    Adds ``_canon{suffix}`` (null when unknown), ``_known{suffix}`` (true when
    nothing was written or the spelling is accepted) and the display rules.
    """
    look = unit_lookup(resolved, suffix)
    out = df.join(look, F.col(written) == F.col(f"_sp{suffix}"), "left")
    return out.withColumn(f"_known{suffix}",
                          F.col(written).isNull() | F.col(f"_sp{suffix}").isNotNull()
                          ).drop(f"_sp{suffix}")
