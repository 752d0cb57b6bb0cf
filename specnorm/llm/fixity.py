"""Locate damaged records between replicas of web archives with Merkle trees.

Every record is hashed with its offset. Ranges of offsets, in order, are hashed from their
records, and wider ranges from those, up to one root for each archive. Equal roots prove equal
archives. Where roots differ, only branches that differ are followed down to the records. A
replica's tree can be stored, so that an audit reads no records of undamaged archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specnorm.llm.frames import stored

#: Bytes of the lowest ranges, and how many ranges each wider one joins.
RANGE_BYTES, FAN_OUT = 1 << 16, 16


def warc_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """Pages of (page_id, url, html) as WARC records: archive, offset, page_id and record.

    Archives hold consecutive page ids, so their size is bounded. Null texts count as empty; pages
    without an id are dealt into archives by their address.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    archive = F.floor(F.coalesce(F.col("page_id"), F.xxhash64("url", "html")) / pages_per_archive)
    rows = pages.select(archive.alias("archive"), "page_id", record.alias("record"))
    earlier = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(earlier), F.lit(0)))


def leaves(records: DataFrame) -> DataFrame:
    """The hash of every record with its offset; a missing record text counts as empty."""
    digest = F.sha2(F.concat_ws(":", F.col("offset").cast("string"), F.coalesce("record", F.lit(""))), 256)
    return records.select("archive", "offset", "page_id", digest.alias("hash"))


def _ordered_hash(place: str) -> Column:
    members = F.array_sort(F.collect_list(F.struct(F.col(place), F.col("hash"))))
    return F.sha2(F.array_join(F.transform(members, lambda m: m["hash"]), ","), 256).alias("hash")


def tree(hashes: DataFrame, levels: int) -> DataFrame:
    """Rows of (archive, level, range, hash) from the lowest ranges to one root for each archive."""
    level = hashes.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("range")).agg(_ordered_hash("offset"))
    whole = level.withColumn("level", F.lit(0))
    for k in range(1, levels):
        level = level.withColumn("wider", F.floor(F.col("range") / FAN_OUT)).groupBy("archive", F.col("wider")).agg(
            _ordered_hash("range")).withColumnRenamed("wider", "range")
        whole = whole.unionByName(level.withColumn("level", F.lit(k)))
    return whole


def locate_damage(kept: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of (archive, offset, page_id, record) that differ between two replicas.

    damage is `changed`, `missing` (from `replica`) or `extra`; both hashes are given. Null
    archives are compared as one; records that repeat at an offset are compared as a list; equal
    or empty replicas give an empty result.
    """
    one, other = (stored(leaves(r)) for r in (kept, replica))
    last = max(r.agg(F.max("offset")).first()[0] or 0 for r in (one, other)) // RANGE_BYTES
    levels = 1
    while last:
        last //= FAN_OUT
        levels += 1
    trees = [stored(tree(r, levels)) for r in (one, other)]

    def differing(a: DataFrame, b: DataFrame, place: str) -> DataFrame:
        same = F.col("a.archive").eqNullSafe(F.col("b.archive")) & (F.col(f"a.{place}") == F.col(f"b.{place}"))
        return a.alias("a").join(b.alias("b"), same, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))

    def inside(rows: DataFrame, damaged: DataFrame, place: str, width: int) -> DataFrame:
        wider = F.floor(F.col(f"r.{place}") / width) == F.col("d.range")
        return rows.alias("r").join(damaged.alias("d"), F.col("r.archive").eqNullSafe(F.col("d.archive")) & wider, "left_semi")

    damaged = None
    for k in reversed(range(levels)):
        sides = [t.where(F.col("level") == k) for t in trees]
        if damaged is not None:
            sides = [inside(s, damaged, "range", FAN_OUT) for s in sides]
        damaged = stored(differing(*sides, "range").select(F.coalesce("a.archive", "b.archive").alias("archive"),
                                                           F.coalesce("a.range", "b.range").alias("range")))
    at_offset = [inside(r, damaged, "offset", RANGE_BYTES).groupBy("archive", "offset").agg(
        F.min("page_id").alias("page_id"), F.array_join(F.array_sort(F.collect_list("hash")), ",").alias("hash")) for r in (one, other)]
    damage = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("changed")
    return differing(*at_offset, "offset").select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.offset", "b.offset").alias("offset"),
        F.coalesce("a.page_id", "b.page_id").alias("page_id"), damage.alias("damage"),
        F.col("a.hash").alias("kept_sha256"), F.col("b.hash").alias("replica_sha256"))
