"""Compare an earlier result export with what the present rules and dictionary give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators.engine import CleanOptions, run_engine
from ..operators.prepare import check_columns, normalize_headers, normalize_labels, stable_row_id, strip_guard_prefix
from ..operators.units import checked_lookup
from ..schema import PASSED, REQUIRED_COLUMNS


def compare_with_prior_results(prior: DataFrame, units: DataFrame) -> DataFrame:
    """Values that show differently now than in an earlier export, with the displays lost and gained.

    Rows with equal input columns belong together, nulls included, and are cleaned once.  The
    displays they had ride through the cleaning pass, so both sets meet without a join.  Rows that
    were rejected then, or are now, show nothing.
    """
    rows = normalize_headers(prior)
    check_columns(rows, [*REQUIRED_COLUMNS, "display_value", "mod_reason"], "earlier results")
    rows = normalize_labels(strip_guard_prefix(rows, ["attribute_value", "display_value"]))
    shown = (F.coalesce(strip(F.col("mod_reason")), F.lit("")) == "") & (strip(F.col("display_value")) != "")
    groups = rows.groupBy(*REQUIRED_COLUMNS).agg(F.collect_set(F.when(shown, F.col("display_value"))).alias("earlier"))
    groups = groups.withColumns({"row_id": stable_row_id(REQUIRED_COLUMNS), "given": F.col("attribute_value")})
    cleaned = run_engine(groups, checked_lookup(units), CleanOptions(), carry=("given", "earlier"), lookup_checked=True)
    both = cleaned.groupBy("ext_pid", "l3_name", "attribute_name", F.col("given").alias("attribute_value")).agg(
        F.first("earlier").alias("earlier"), F.collect_set(F.when(F.col("status") == PASSED, F.col("display_value"))).alias("current"))
    return both.select(*REQUIRED_COLUMNS, F.array_sort(F.array_except("earlier", "current")).alias("lost"),
                       F.array_sort(F.array_except("current", "earlier")).alias("gained")).where((F.size("lost") > 0) | (F.size("gained") > 0))
