"""The whole batch cleaning job: read, clean, write passed, rejected and unprocessed rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession

from ..operators.cleaners import clean_attributes, step_metrics
from ..operators.engine import CleanOptions
from ..sources import io


def cleanup_job(spark: SparkSession, attributes_path: str, units_path: str, output_path: str,
                overwrite: bool = False, attributes_format: str = "parquet",
                units_format: str = "parquet", output_format: str = "csv",
                opts: CleanOptions | None = None) -> DataFrame:
    """Clean an attribute table and write every result row once, split by status and step.

    Layout: ``output_path/rows/folder=<passed|mod|remain>/step=<step>/`` and the
    step counts under ``output_path/step_metrics/``.  The cleaning plan runs
    once; the metrics count the rows as they are written.  Refuses an existing
    ``output_path`` unless ``overwrite`` is set.  Returns the rows read back.
    """
    if not overwrite and io.path_exists(spark, output_path):
        raise FileExistsError(f"output already exists: {output_path}")
    attributes = io.read_attributes(spark, attributes_path, attributes_format)
    units = io.read_units(spark, units_path, units_format)
    results = clean_attributes(attributes, units, opts)
    rows_path = posixpath.join(output_path, "rows")
    seen = Observation()
    io.write_export(results, rows_path, overwrite=overwrite, fmt=output_format, seen=seen)
    written = io.read_export(spark, rows_path, output_format)
    step_metrics(written, seen=seen).write.mode("overwrite" if overwrite else "errorifexists").parquet(
        posixpath.join(output_path, "step_metrics"))
    return written


def spreadsheet_cleanup_job(spark: SparkSession, exports: str, units_table: str, output: str,
                            overwrite: bool = False) -> DataFrame:
    """Clean headed CSV exports with the dictionary of a SQL table and store the results.

    Columns are found by each file's own header.  An existing ``output`` is an error
    unless ``overwrite`` is set.  Returns the stored results, read back.
    """
    if not overwrite and io.path_exists(spark, output):
        raise FileExistsError(f"output already exists: {output}")
    attributes = io.read_attributes(spark, exports, "csv")
    results = clean_attributes(attributes, io.read_units(spark, units_table, "table"))
    results.write.mode("overwrite" if overwrite else "errorifexists").parquet(output)
    return spark.read.schema(results.schema).parquet(output)
