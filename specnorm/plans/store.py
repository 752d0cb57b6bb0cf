"""Cleaned results kept in a folder, and the jobs that bring them up to date in place.

Cleaning a whole catalogue again because one unit changed its display would be a waste.  The
store remembers the dictionary that its rows were cleaned by, so an update finds the rows that
depend on a difference and cleans only those.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.text import remove_guard
from ..operators.cleaners import clean_attributes
from ..operators.engine import CleanOptions
from ..operators.prepare import check_columns, normalize_headers
from ..operators.units import bounded_broadcast, resolve_unit_dictionary
from ..schema import MOD, PASSED, REMAIN, REQUIRED_COLUMNS, RESULT_TABLE_NAMES
from ..sources.io import CSV_READ_OPTIONS, path_exists
from .common import cut_lineage

PART = ["row_id", "part_index"]


class ResultStore:
    """A table of cleaned results under ``root``, kept as a first version and what updates replaced.

    ``results/version=<n>/`` holds the rows that update ``n`` brought, ``versions/`` the numbers of
    the finished ones, ``dictionary/`` the resolved unit dictionary that the rows were cleaned by,
    and ``reports/`` what each update changed.  ``read`` gives each ``row_id`` as its last version
    has it, so an update costs in proportion to the rows that it replaces.  A job that is stopped
    halfway leaves all rows in their old state; running it again completes it.  After
    ``fold_after`` updates the rows in force are written together, and older ones are no longer read.
    """

    def __init__(self, spark: SparkSession, root: str, opts: CleanOptions | None = None, fold_after: int = 24):
        self.spark, self.opts, self.fold_after = spark, opts, fold_after
        self.results_path, self.dictionary_path, self.versions_path, self.reports_path = (
            posixpath.join(root, name) for name in ("results", "dictionary", "versions", "reports"))

    def create(self, results: DataFrame, units: DataFrame, buckets: int = 64) -> None:
        """Store ``results``, which ``units`` gave; an existing store is an error.

        Each later update is dealt by ``row_id`` into at most ``buckets`` files.
        """
        if path_exists(self.spark, self.results_path):
            raise FileExistsError(f"results already exist: {self.results_path}")
        self._write(results, 0, 0, buckets)
        resolve_unit_dictionary(units).write.parquet(self.dictionary_path)

    def read(self) -> DataFrame:
        last = self._last()
        rows = self.spark.read.parquet(self.results_path).where(F.col("version").between(last["first"], last.version))
        if last.version > last["first"]:
            replaced = rows.where(F.col("version") > last["first"]).groupBy("row_id").agg(F.max("version").alias("in_force"))
            rows = rows.join(replaced, "row_id", "left").where(F.col("version") == F.coalesce("in_force", F.lit(last["first"])))
        return rows.select(*RESULT_TABLE_NAMES)

    def dictionary(self) -> DataFrame:
        return self.spark.read.parquet(self.dictionary_path)

    def _last(self) -> Row:
        """The last finished version, with the first one that is still read."""
        return self.spark.read.parquet(self.versions_path).orderBy(F.desc("version")).first()

    def _write(self, rows: DataFrame, version: int, first: int, buckets: int) -> None:
        rows.select(*RESULT_TABLE_NAMES).write.mode("overwrite").parquet(posixpath.join(self.results_path, f"version={version}"))
        self.spark.createDataFrame([(version, first, buckets)], "version int, first int, buckets int").coalesce(1).write.mode("append").parquet(
            self.versions_path)

    def replace(self, fresh: DataFrame) -> None:
        """Put ``fresh`` in the place of all rows with the same ``row_id``."""
        last = self._last()
        version = last.version + 1
        self._write(fresh.repartition(last.buckets, "row_id"), version, last["first"], last.buckets)
        if version - last["first"] >= self.fold_after:
            self._write(self.read(), version + 1, version + 1, last.buckets)

    def report(self, rows: DataFrame) -> DataFrame:
        """Store a report before the rows that it compares are replaced."""
        path = posixpath.join(self.reports_path, uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def changed_units(old: DataFrame, new: DataFrame) -> DataFrame:
    """Units by which stored rows can depend on a difference between two resolved dictionaries.

    These are the spellings whose entry was added, dropped or altered, as rows with an unknown
    unit show them, and the canonical units that they stood for.
    """
    def entries(resolved: DataFrame, name: str) -> DataFrame:
        return resolved.select("spelling", F.struct("canonical", "fraction", "spaced", "joiner").alias(name))

    both = entries(old, "old").join(entries(new, "new"), "spelling", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(F.explode(F.array("spelling", "old.canonical")).alias("unit")).where("unit is not null").distinct()


def apply_dictionary_update(store: ResultStore, units: DataFrame) -> DataFrame:
    """Bring stored results up to date with a new unit dictionary and list those that changed.

    Only rows that show a changed unit are cleaned, from their stored input columns.  One row
    for each result whose cleaned row differs in any column, with its status, reason, first
    unit and display before and after.  The same dictionary again changes nothing.
    """
    changed = changed_units(store.dictionary(), resolve_unit_dictionary(units))
    first, second = (bounded_broadcast(changed.select(F.col("unit").alias(n))) for n in ("first", "second"))
    rows = store.read()
    showing = (rows.join(first, F.col("unit1") == F.col("first"), "left").join(second, F.col("unit2") == F.col("second"), "left")
               .where(F.coalesce("first", "second").isNotNull()).select("row_id").distinct())
    before = cut_lineage(rows.join(showing, "row_id", "left_semi"))
    source = before.where("part_index = 0").select(*REQUIRED_COLUMNS, "row_id")
    after = cut_lineage(clean_attributes(source, units, store.opts, prepared=True))

    def side(results: DataFrame, name: str) -> DataFrame:
        return results.select(*PART, F.struct(*[c for c in RESULT_TABLE_NAMES if c not in PART]).alias(name))

    differing = side(before, "old").join(side(after, "new"), PART, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    shown = {"status": "status", "reason": "mod_reason", "unit1": "unit1", "display": "display_value"}
    report = store.report(differing.select(*PART, *[F.col(f"{age}.{c}").alias(f"{age}_{name}") for name, c in shown.items() for age in ("old", "new")]))
    if not report.isEmpty():
        store.replace(after.join(report.select("row_id").distinct(), "row_id", "left_semi"))
    resolve_unit_dictionary(units).write.mode("overwrite").parquet(store.dictionary_path)
    return report


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Corrected values by ``row_id`` from headed CSV files, without their guard prefix.

    A row that several lines correct differently takes the first value in code point order.
    """
    lines = normalize_headers(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    check_columns(lines, ["row_id", "attribute_value"], "corrections")
    return lines.where("row_id is not null").groupBy(F.col("row_id").cast("long").alias("row_id")).agg(
        F.min(remove_guard(F.col("attribute_value"))).alias("new_value"))


def apply_review_corrections(store: ResultStore, corrections: DataFrame, units: DataFrame) -> DataFrame:
    """Clean the values that reviewers corrected, replace their stored rows, and report each.

    ``corrections`` has ``row_id`` and ``new_value``.  A value that equals the stored one is no
    correction, so the same file again changes nothing.  A correction is accepted if all its new
    rows passed; otherwise ``reasons`` says why not.
    """
    rejected = store.read().where(F.col("status").isin(MOD, REMAIN)).select(*REQUIRED_COLUMNS, "row_id").distinct()
    corrected = cut_lineage(rejected.join(corrections, "row_id").where(~F.col("attribute_value").eqNullSafe(F.col("new_value"))))
    source = corrected.withColumn("attribute_value", F.col("new_value")).select(*REQUIRED_COLUMNS, "row_id")
    after = cut_lineage(clean_attributes(source, units, store.opts, prepared=True))
    outcome = after.groupBy("row_id").agg(F.every(F.col("status") == PASSED).alias("accepted"), F.array_sort(F.collect_set("mod_reason")).alias("reasons"))
    report = store.report(corrected.select("row_id", F.col("attribute_value").alias("old_value"), "new_value").join(outcome, "row_id"))
    if not report.isEmpty():
        store.replace(after)
    return report
