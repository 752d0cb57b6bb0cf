"""Streaming jobs over the attribute change feed.

The feed is read with Structured Streaming from a folder of parquet files;
progress, de-duplication and aggregation state live in a checkpoint folder,
so a stopped job restarts where it left off.  Every sink is idempotent per
micro-batch (``foreachBatch`` writes a folder named by the batch id, or a
merge that is a no-op when repeated), so a batch replayed after a failure
neither loses nor repeats rows.

Redelivered changes are dropped by ``change_id``, however late they come: the
state keeps every id, since a watermark would also discard late first deliveries.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from ..operators.cleaners import step_metrics_from_counts, step_counts
from ..operators.engine import CleanOptions, run_engine
from ..operators.prepare import normalize_labels, strip_guard_prefix
from ..operators.units import checked_lookup
from ..plans.changes import UpsertTable, change_events
from ..schema import INVALID_UNIT, MOD, RESULT_TABLE_NAMES

CHANGE_SCHEMA = StructType([
    StructField("change_id", LongType()),
    StructField("ext_pid", StringType()),
    StructField("l3_name", StringType()),
    StructField("attribute_name", StringType()),
    StructField("attribute_value", StringType()),
    StructField("op", StringType()),
    StructField("changed_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("batch_hour", LongType()),
])


def read_changes(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The change feed as a stream: one micro-batch per ``files_per_batch`` files."""
    return (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def distinct_changes(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies (same ``change_id``); no change is lost, whatever its delay."""
    return stream.dropDuplicates(["change_id"])


def unit_lookup(units: DataFrame) -> DataFrame:
    """The resolved dictionary, size-checked for broadcast once per stream."""
    return checked_lookup(units)


def clean_changes(changes: DataFrame, lookup: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Clean upsert changes as the cascade cleans attribute rows; ``row_id`` is the change id.

    ``lookup`` comes from ``unit_lookup``.
    """
    rows = changes.where(F.col("op") == "upsert").select(
        "ext_pid", "l3_name", "attribute_name", "attribute_value",
        F.col("change_id").alias("row_id"), "change_id", "changed_at")
    prepared = strip_guard_prefix(normalize_labels(rows), ["attribute_value"])
    return run_engine(prepared, lookup, CleanOptions(), keep_internal=keep_internal,
                      carry=("change_id", "changed_at"), lookup_checked=True)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


REVIEW_COLUMNS = ["change_id"] + [c for c in RESULT_TABLE_NAMES if c != "row_id"]


def stream_review_queue(spark: SparkSession, source: str, units: DataFrame, checkpoint: str,
                        output: str, files_per_batch: int = 1) -> DataFrame:
    """Append the rejected results of every distinct upsert change to a review table.

    Runs the stream to the end of the available input (``availableNow``) and
    returns the review table.
    """
    lookup = unit_lookup(units)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = clean_changes(batch, lookup).where(F.col("status") == MOD).select(*REVIEW_COLUMNS)
        rows.write.mode("overwrite").parquet(posixpath.join(output, f"batch={batch_id}"))

    q = (distinct_changes(read_changes(spark, source, files_per_batch)).writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(_review_schema(spark)).parquet(output).select(*REVIEW_COLUMNS)


def _review_schema(spark: SparkSession) -> StructType:
    from ..schema import RESULT_SCHEMA
    fields = [StructField("change_id", LongType())] + [f for f in RESULT_SCHEMA.fields if f.name != "row_id"]
    return StructType(fields + [StructField("batch", LongType())])


def stream_clean_changes(spark: SparkSession, source: str, units: DataFrame, checkpoint: str,
                         table_root: str, files_per_batch: int = 1) -> DataFrame:
    """Keep one current cleaned result per product attribute as edits stream in.

    Each micro-batch is merged into a bucketed upsert table; the latest event
    per key wins whatever the arrival order, so late edits still count.
    """
    table = UpsertTable(spark, table_root, units)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    # A merge ignores changes that it holds already, so redeliveries need no state here.
    q = (read_changes(spark, source, files_per_batch).writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    cols = ["ext_pid", "attribute_key", "change_id"] + [
        c for c in RESULT_TABLE_NAMES if c not in ("ext_pid", "row_id")]
    return table.read().select(*cols)


def stream_step_metrics(spark: SparkSession, source: str, units: DataFrame, checkpoint: str,
                        output: str, files_per_batch: int = 1) -> DataFrame:
    """Running per-step counts over all distinct upsert changes received so far.

    The counts are a streaming aggregation (state in the checkpoint); each
    micro-batch writes the complete counts, and the metrics are derived from
    the latest counts.
    """
    cleaned = clean_changes(distinct_changes(read_changes(spark, source, files_per_batch)),
                            unit_lookup(units))
    counts = step_counts(cleaned)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            posixpath.join(output, f"epoch={batch_id}"))

    q = (counts.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    latest = spark.read.parquet(output)
    latest = latest.where(F.col("epoch") == latest.agg(F.max("epoch")).first()[0]).drop("epoch", "batch")
    return step_metrics_from_counts(latest).drop("step_order")


def invalid_unit_spelling() -> "F.Column":
    """The unknown spelling behind an 'Invalid unit' rejection (second endpoint if the first was fine)."""
    return (F.when(F.col("_eerr1") == INVALID_UNIT, F.col("_eunit1"))
            .when(F.col("_eerr2") == INVALID_UNIT, F.col("_eunit2")))


def in_time(batch: DataFrame, earlier: DataFrame, lateness: str) -> DataFrame:
    """Changes whose hour is still open when they are delivered.

    The watermark of a delivery is the largest ``changed_at`` of all earlier delivery hours, in
    this micro-batch or in ``earlier`` ones (``batch_hour``, ``last``), minus ``lateness``.  An
    hour that ends at or before it is closed.
    """
    before = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row per delivery hour.
    hours = delivered(batch).union(earlier).groupBy("batch_hour").agg(F.max("last").alias("last")).select(
        "batch_hour", F.max("last").over(before).alias("_seen"))
    hour_end = F.date_trunc("hour", "changed_at") + F.expr("interval 1 hour")
    open_hour = F.col("_seen").isNull() | (hour_end > F.col("_seen") - F.expr(f"interval {lateness}"))
    return batch.join(F.broadcast(hours), "batch_hour").where(open_hour).drop("_seen")


def delivered(batch: DataFrame) -> DataFrame:
    """The delivery hours of a batch, each with its largest ``changed_at`` as ``last``."""
    return batch.groupBy("batch_hour").agg(F.max("changed_at").alias("last"))


def stream_unknown_units_hourly(spark: SparkSession, source: str, units: DataFrame, checkpoint: str,
                                output: str, lateness: str = "6 hours", files_per_batch: int = 1) -> DataFrame:
    """Hourly counts, by edit time, of unknown unit spellings, late edits cut by a watermark.

    Each micro-batch judges its deliveries by what came before them, cleans the changes that are
    in time, and stores only the unknown spellings found and the times reached, under its own
    number; a repeated micro-batch replaces its own folders.  So a restarted job cleans new
    changes only.  The result counts what was found, each change once, open hours included.
    """
    found, reached = posixpath.join(output, "found"), posixpath.join(output, "reached")
    lookup = unit_lookup(units)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = delivered(batch).limit(0)
        if batch_id:
            earlier = spark.read.schema("batch_hour long, last timestamp, epoch long").parquet(reached).where(F.col("epoch") < batch_id).drop("epoch")
        kept = in_time(batch, earlier, lateness).dropDuplicates(["change_id"])
        unknown = clean_changes(kept, lookup, keep_internal=True).where(F.col("_reason") == INVALID_UNIT)
        hour = F.date_trunc("hour", "changed_at").alias("window_start")
        (unknown.groupBy("change_id", hour, invalid_unit_spelling().alias("written_unit")).agg(F.count(F.lit(1)).alias("changes"))
         .write.mode("overwrite").parquet(posixpath.join(found, f"epoch={batch_id}")))
        delivered(batch).write.mode("overwrite").parquet(posixpath.join(reached, f"epoch={batch_id}"))

    q = (read_changes(spark, source, files_per_batch).writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    rows = spark.read.schema("change_id long, window_start timestamp, written_unit string, changes long").parquet(found)
    return (rows.dropDuplicates(["change_id", "written_unit"]).groupBy("window_start", "written_unit")
            .agg(F.sum("changes").alias("changes")))


__all__ = ["read_changes", "distinct_changes", "clean_changes", "stream_review_queue",
           "stream_clean_changes", "stream_step_metrics", "stream_unknown_units_hourly",
           "change_events"]
