"""Distributed building blocks shared by the report queries.

Ranking and top-k here never put a whole group, or a whole table, into one
task: candidates are pre-selected per salted sub-group, and global ranks are
computed from range-partitioned runs plus per-partition offsets.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import lower_strip


def label(col: str) -> Column:
    """A label lower-cased and trimmed (null stays null)."""
    return lower_strip(F.col(col))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_on: Column | None = None,
                    salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    Rows are first cut to the top ``k`` of each (group, salt) sub-group, so a
    hot group is spread over ``salts`` tasks; the final ranking then sees at
    most ``k * salts`` candidates per group.  Exact, because every member of
    a group's top ``k`` is in the top ``k`` of its own sub-group.
    """
    salt = F.pmod(F.xxhash64(salt_on if salt_on is not None else F.struct(*order)), F.lit(salts))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = (df.withColumn("_salt", salt).withColumn("_r1", F.row_number().over(w1))
           .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Rank 1..n over the whole table under ``order`` (a total order), without one task.

    Rows are range-partitioned on the order, stored, ranked inside each
    partition, and shifted by the row counts of the partitions before them (a
    table with one row per partition).  Storing them once matters: range bounds
    are sampled, so a second partitioning could cut elsewhere.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local = parted.withColumn("_lr", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(rank_col, (F.col("_off") + F.col("_lr")).cast("int"))
            .drop("_pid", "_lr", "_off"))


def signed(magnitude: str, polarity: str) -> Column:
    """The magnitude, negative when the polarity is exactly ``-``."""
    return F.when(F.col(polarity) == "-", -F.col(magnitude)).otherwise(F.col(magnitude))


def checkpoint_dir(spark) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Every executor and a restarted driver must be able to read it.  Only a
    session that names none, as a local one does, gets a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can read")
        path = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and continue from the stored copy.

    Used where a job feeds one cleaning pass into another, so the second plan
    starts from stored rows instead of the first pass's expressions; the
    stored copy also survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
