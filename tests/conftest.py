"""Shared Spark session and small tables for the tests."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# A small invented unit dictionary.  Row 3 checks that the first display rule
# of a canonical unit wins; rows 7 and 8 check that the last spelling wins.
UNIT_ROWS = [
    (1, "inch", "in", "fraction", "space", "x", "to"),
    (2, '"', "in", "fraction", "space", "x", "to"),
    (3, "in.", "in", "decimal", "nospace", "x", "to"),
    (4, "mm", "mm", "decimal", "space", "x", "-"),
    (5, "millimeter", "mm", "decimal", "space", "x", "-"),
    (6, "cm", "cm", "decimal", "space", "x", " ~ "),
    (7, "lbs", "kg", "decimal", "space", "x", "to"),
    (8, "lbs", "lb", "decimal", "space", "x", "to"),
    (9, "volts", "V", "decimal", "nospace", "x", "to"),
    (10, "deg F", "°F", "decimal", "nospace", "x", "to"),
    (11, "ton", "ton", "decimal", "space", "x", None),
    (12, "px", "px", None, None, "x", None),
]
UNIT_DDL = ("ordinal int, units string, display string, type string, space string, "
            "separator string, range string")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoint"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def units(spark):
    return spark.createDataFrame(UNIT_ROWS, UNIT_DDL)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.001")


def attribute_frame(spark, rows):
    """Rows of (row_id, attribute_name, attribute_value) as a raw attribute table."""
    data = [(rid, "P1", "Cat", name, value) for rid, name, value in rows]
    return spark.createDataFrame(
        data, "row_id long, ext_pid string, l3_name string, attribute_name string, "
              "attribute_value string")
