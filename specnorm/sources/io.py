"""Readers and writers of attribute tables, unit dictionaries and cleaned results.

CSV is read and written so that text survives a round trip byte for byte:
quotes are escaped by doubling, leading and trailing blanks are kept, and
values may span lines.  Parquet is read with the same declared schema.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import add_guard
from ..operators.cleaners import step_count_columns
from ..operators.prepare import VALUE_COLUMNS, check_columns, normalize_headers
from ..schema import (ATTRIBUTE_FILE_SCHEMA, MOD, PASSED, REMAIN, REQUIRED_COLUMNS, RESULT_SCHEMA,
                      RESULT_TABLE_NAMES, UNIT_COLUMNS, UNIT_FILE_SCHEMA)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# An unquoted empty field is null and a quoted one is empty text.  Spark reads both as null
# unless null has a spelling of its own, here a character that text doesn't hold.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001"}

FOLDER_COLUMN = "folder"


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as text columns named by each file's own header.

    Files with the same header are read together; the others are matched by name.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").distinct().collect()]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        header = tuple(spark.read.options(**CSV_READ_OPTIONS).csv(file).columns)
        by_header.setdefault(header, []).append(file)
    if not files:
        raise FileNotFoundError(f"no CSV files in {path}")
    parts = [normalize_headers(spark.read.options(**CSV_READ_OPTIONS).schema(
        StructType([StructField(c, StringType()) for c in header])).csv(same)) for header, same in sorted(by_header.items())]
    for part in parts:
        check_columns(part, REQUIRED_COLUMNS)
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _by_header(df: DataFrame, schema: StructType) -> DataFrame:
    """The schema's columns by name, in its order and types; optional ones may be absent."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name in df.columns])


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return _by_header(read_headed_csv(spark, path), schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_attributes(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: StructType = ATTRIBUTE_FILE_SCHEMA) -> DataFrame:
    """Load the attribute table with declared types (no inference), text kept as stored.

    CSV columns are found by their headers, which may be spaced, in any case and order.
    """
    return _read(spark, path, schema, fmt)


def read_units(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the unit dictionary and fail, naming them, if required columns are missing.

    With ``fmt="table"``, ``path`` is the name of a SQL table or view.
    """
    if fmt == "table":
        df = spark.table(path)
    elif fmt == "csv":
        df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    else:
        df = spark.read.parquet(path)
    check_columns(df, UNIT_COLUMNS, "unit dictionary")
    cols = [F.col(c).cast("string").alias(c) for c in UNIT_COLUMNS]
    if "ordinal" in df.columns:
        cols = [F.col("ordinal").cast("int").alias("ordinal")] + cols
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def export_rows(results: DataFrame) -> DataFrame:
    """Result rows as exported: folder by status, guard prefixes on passed and mod rows.

    Passed rows carry no reason; unprocessed rows keep their text unprefixed.
    """
    guarded = F.col("status") != REMAIN
    cols = {c: F.when(guarded, add_guard(F.col(c))).otherwise(F.col(c)) for c in VALUE_COLUMNS}
    cols["mod_reason"] = F.when(F.col("status") == PASSED, F.lit(None)).otherwise(F.col("mod_reason"))
    cols[FOLDER_COLUMN] = F.col("status")
    return results.withColumns(cols)


def write_export(results: DataFrame, path: str, overwrite: bool = False, fmt: str = "csv",
                 statuses: tuple[str, ...] = (PASSED, MOD, REMAIN), seen: Observation | None = None) -> None:
    """Write result rows under ``path/folder=<status>/step=<step>/`` in one pass.

    The cleaning plan runs once for all folders.  An existing ``path`` is an
    error unless ``overwrite`` is set.  ``seen`` gets the step counts of the
    rows as they are written.
    """
    spark = results.sparkSession
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    rows = export_rows(results.where(F.col("status").isin(*statuses)))
    if seen is not None:
        rows = rows.observe(seen, *step_count_columns())
    writer = rows.write.mode("overwrite" if overwrite else "errorifexists").partitionBy(FOLDER_COLUMN, "step")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)
    else:
        writer.parquet(path)


def read_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an export back with the result schema, plus ``folder`` and ``step``."""
    fields = [f for f in RESULT_SCHEMA.fields if f.name != "step"]
    schema = StructType(fields + [StructField(FOLDER_COLUMN, StringType()), StructField("step", StringType())])
    reader = spark.read.schema(schema)
    df = reader.options(**CSV_READ_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)
    return df.select(FOLDER_COLUMN, *RESULT_TABLE_NAMES)


def write_results(results: DataFrame, path: str, overwrite: bool = False, fmt: str = "csv") -> None:
    """Write passed and rejected rows per step, with guard prefixes."""
    write_export(results, path, overwrite, fmt, statuses=(PASSED, MOD))


def write_unprocessed(results: DataFrame, path: str, overwrite: bool = False, fmt: str = "csv") -> None:
    """Write the rows no cleaner took, without guard prefixes."""
    write_export(results, path, overwrite, fmt, statuses=(REMAIN,))
