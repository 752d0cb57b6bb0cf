"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with columns c0, c1, ..., and the new name of each old one.

    Whatever an operator adds to such a table, it can't meet a column of the same name.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]
    return rows.toDF(*names), dict(zip(rows.columns, names))


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several rows have, as column `key`."""
    return rows.groupBy(quoted(key).alias("key")).agg(F.count("*").alias("n")).where("n > 1 and key is not null").select("key")


def for_arrow(rows: DataFrame, text: str, dropped: tuple[str, ...] = (), keep_text: bool = False) -> tuple[DataFrame, list[str]]:
    """Columns c0, c1, ... and last the text as `text`, with the original names of the numbered ones.

    Neutral names pass through Arrow whatever the table's columns are called.
    """
    names = [c for c in rows.columns if c not in dropped and (keep_text or c != text)]
    return rows.select(*(quoted(c).alias(f"c{i}") for i, c in enumerate(names)), quoted(text).alias("text")), names


def stored(rows: DataFrame) -> DataFrame:
    """Write rows that are read more than once to the session's shared folder and read them back.

    The folder is the one named by spark.checkpoint.dir, which every executor must see, so the
    stored rows outlive lost executors. Only a session without that setting gets a folder of
    its own, as a local test session does.
    """
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can read")
        shared = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(shared)
    path = f"{shared.rstrip('/')}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def rank_within(rows: DataFrame, keys: list[str], bucket: Column, order: list[Column], buckets: int, name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, by bucket and then `order`.

    A key's rows are numbered bucket by bucket in parallel and shifted by the sizes of its
    earlier buckets, so a key with most of the rows doesn't meet in one task. The table of
    shifts has at most `buckets` rows for each key; use it for few keys only.
    """
    rows = rows.withColumn("__bucket", F.pmod(bucket, F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(*keys, "__bucket").agg(F.count("*").alias("__n"))
    shifts = shifts.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    inside = F.row_number().over(Window.partitionBy(*keys, "__bucket").orderBy(*order))
    return (rows.withColumn("__place", inside).join(F.broadcast(shifts), [*keys, "__bucket"])
            .withColumn(name, F.col("__before") + F.col("__place") - 1).drop("__bucket", "__place", "__before"))
