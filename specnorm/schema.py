"""Column names, order and types of the attribute tables."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The four columns every attribute table must carry.
REQUIRED_COLUMNS = ["ext_pid", "l3_name", "attribute_name", "attribute_value"]

# The eleven result columns, in their fixed order, with their types.
RESULT_COLUMNS = [
    ("data_type", StringType()),
    ("key_value", LongType()),
    ("child_attribute", StringType()),
    ("polarity1", StringType()),
    ("value1", StringType()),
    ("unit1", StringType()),
    ("polarity2", StringType()),
    ("value2", StringType()),
    ("unit2", StringType()),
    ("display_value", StringType()),
    ("mod_reason", StringType()),
]
RESULT_NAMES = [name for name, _ in RESULT_COLUMNS]

# Columns the cleaning job adds after the result columns.
EXTRA_COLUMNS = [
    ("row_id", LongType()),
    ("part_index", IntegerType()),
    ("step", StringType()),
    ("status", StringType()),
    ("magnitude1", DoubleType()),
    ("magnitude2", DoubleType()),
]

# Working table: the four input columns, the result columns, row_id.
WORKING_NAMES = REQUIRED_COLUMNS + RESULT_NAMES + ["row_id"]

# Cleaned result table.
RESULT_TABLE_NAMES = REQUIRED_COLUMNS + RESULT_NAMES + [n for n, _ in EXTRA_COLUMNS]

RESULT_SCHEMA = StructType(
    [StructField(n, StringType()) for n in REQUIRED_COLUMNS]
    + [StructField(n, t) for n, t in RESULT_COLUMNS]
    + [StructField(n, t) for n, t in EXTRA_COLUMNS]
)

# The unit dictionary's required columns; ``ordinal`` is optional.
UNIT_COLUMNS = ["units", "display", "type", "space", "separator", "range"]

ATTRIBUTE_FILE_SCHEMA = StructType([
    StructField("row_id", LongType()),
    StructField("ext_pid", StringType()),
    StructField("l3_name", StringType()),
    StructField("attribute_name", StringType()),
    StructField("attribute_value", StringType()),
    StructField("source", StringType()),
    StructField("loaded_at", TimestampType()),
])

UNIT_FILE_SCHEMA = StructType(
    [StructField("ordinal", IntegerType())] + [StructField(n, StringType()) for n in UNIT_COLUMNS]
)

# Cleaning steps in their default order, and the step of untaken rows.
STEPS = ["text", "quantity", "thread", "dimension", "range"]
NO_STEP = "none"

PASSED, MOD, REMAIN = "passed", "mod", "remain"

UNPROCESSED = "Unprocessed by any cleaner"
INVALID_UNIT = "Invalid unit"
UNIT_MISMATCH = "Unit mismatch in range"
NO_DISPLAY = "could not build display_value"


class MissingColumnsError(KeyError):
    """A table lacks columns the job requires."""

    def __init__(self, missing: list[str], table: str = "attribute table"):
        self.missing = list(missing)
        super().__init__(f"{table}: missing required columns: {', '.join(self.missing)}")
