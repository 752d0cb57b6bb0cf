"""Preparation of raw or earlier-output attribute rows (narrow projections only)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import add_guard, lower_strip, remove_guard
from ..schema import REQUIRED_COLUMNS, RESULT_COLUMNS, RESULT_NAMES, MissingColumnsError

VALUE_COLUMNS = ["attribute_value", "value1", "value2", "display_value"]
SHORT_NAMES = {"attribute": "attribute_name", "value": "attribute_value"}


def header_name(name: str) -> str:
    """Runs of white space become one underscore, then lower case; no trimming."""
    return re.sub(r"\s+", "_", name).lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename spreadsheet headers to the job's column names.

    ``Ext PID`` becomes ``ext_pid`` and ``L3  Name`` ``l3_name``; the short
    headers ``attribute`` and ``value`` become ``attribute_name`` and
    ``attribute_value`` when those are not already present.  Idempotent.
    """
    names = [header_name(c) for c in df.columns]
    final = []
    for n in names:
        target = SHORT_NAMES.get(n)
        final.append(target if target and target not in names else n)
    if final == df.columns:
        return df
    return df.toDF(*final)


def normalize_labels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lower-case and strip the label columns so label variants compare equal.

    Absent or non-text columns are skipped; inner blanks are kept.
    """
    columns = ["l3_name", "attribute_name"] if columns is None else columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    todo = {c: lower_strip(F.col(c)) for c in columns if isinstance(types.get(c), StringType)}
    return df.withColumns(todo) if todo else df


def strip_guard_prefix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove one leading ``rp_`` (any case) from the value columns present."""
    columns = VALUE_COLUMNS if columns is None else columns
    todo = {c: remove_guard(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(todo) if todo else df


def add_guard_prefix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Prepend ``rp_`` to non-null values of the value columns present."""
    columns = VALUE_COLUMNS if columns is None else columns
    todo = {c: add_guard(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(todo) if todo else df


def check_columns(df: DataFrame, required: list[str], table: str = "attribute table") -> None:
    """Raise ``MissingColumnsError`` naming every required column that is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, table)


def stable_row_id(columns: list[str]) -> Column:
    """64-bit id from the four input columns; equal rows get equal ids in every run.

    Null flags are hashed too, so a null never collides with a neighbour's value.
    """
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def conform_schema(df: DataFrame, reset: bool = False) -> DataFrame:
    """Give the working table its fixed columns, order and types.

    The four required columns must exist (else ``MissingColumnsError``).  The
    result columns follow in fixed order, null when absent or when ``reset``.
    ``row_id`` comes last: kept when the input has one, else a stable hash of
    the four input columns.  Extra columns are dropped.
    """
    check_columns(df, REQUIRED_COLUMNS)
    cols = [F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS]
    for name, dtype in RESULT_COLUMNS:
        if reset or name not in df.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    if "row_id" in df.columns:
        cols.append(F.col("row_id").cast("long").alias("row_id"))
    else:
        cols.append(stable_row_id(REQUIRED_COLUMNS).alias("row_id"))
    return df.select(*cols)


def prepare_attributes(df: DataFrame) -> DataFrame:
    """Make raw or earlier-output rows ready for cleaning.

    Headers and labels are normalised, the guard prefix is removed from the
    attribute value, and the working schema is applied with all result
    columns reset, so an earlier export can be cleaned again from scratch.  A
    missing row id is hashed from the normalised columns.
    """
    df = normalize_headers(df)
    check_columns(df, REQUIRED_COLUMNS)
    df = normalize_labels(df)
    df = strip_guard_prefix(df, ["attribute_value"])
    return conform_schema(df, reset=True)


__all__ = [
    "VALUE_COLUMNS", "normalize_headers", "normalize_labels", "strip_guard_prefix",
    "add_guard_prefix", "conform_schema", "prepare_attributes", "check_columns",
    "stable_row_id", "RESULT_NAMES",
]
