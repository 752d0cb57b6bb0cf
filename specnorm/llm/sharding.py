"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in arbitrary shards. In each turn every group of linked documents looks where
its members are, and members in its smaller parts move to the shard that holds most of them, as
far as all moves there fit its quota. A group's state is one row with its members per shard, so
a turn reads no documents. At last documents are joined with their groups' shares, ordered by
shard and cut into equal runs, with unlinked documents at the seams. Links cut are those of
groups too large for a shard, or squeezed out of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specnorm.llm.frames import numbered, quoted, rank_within, stored

#: Share of a shard that linked documents may fill. Shares are drawn by hash, so the rest, filled
#: by unlinked documents, takes up chance differences at the seams.
LINKED_SHARE = 0.95


def text_group(text: str = "text") -> Column:
    """The same number for equal texts; a null text equals an empty one."""
    whole = F.coalesce(quoted(text), F.lit(""))
    return F.xxhash64(whole, F.crc32(whole))


def _uniform(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _pick(weights: Column, draw: Column) -> Column:
    """The first place where the running total of an array exceeds `draw` of its sum."""
    total = F.aggregate(weights, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("place"))
    return F.aggregate(weights, start, lambda a, w: F.struct(
        (a["sum"] + w).alias("sum"), (a["place"] + (a["sum"] + w <= draw * total).cast("int")).alias("place")))["place"]


def propagate(groups: DataFrame, room: list[int], turns: int = 12) -> tuple[DataFrame, list[int]]:
    """Concentrate each group's `parts` (members per shard) under quotas; also the room left."""
    shards = range(len(room))
    for turn in range(turns + 1):
        held = groups.select(*(F.sum(F.col("parts")[s]).alias(str(s)) for s in shards)).first()
        free = [max(0, int(LINKED_SHARE * room[s]) - (held[s] or 0)) for s in shards]
        if turn == turns:
            break
        open_shards = F.array(*(F.lit(f > 0) for f in free))
        best = F.array_max(F.transform("parts", lambda n, s: F.when(F.get(open_shards, s), F.struct(
            n.alias("n"), F.xxhash64("group", s).alias("tie"), s.alias("to")))))
        wishes = groups.withColumn("best", best).withColumn("wish", F.transform("parts", lambda n, s: F.when(
            (s != F.col("best.to")) & (n <= F.col("best.n")), n).otherwise(F.lit(0).cast("long"))))
        going = F.aggregate("wish", F.lit(0).cast("long"), lambda a, b: a + b)
        wanted = {r.to: r.n for r in wishes.groupBy("best.to").agg(F.sum(going).alias("n")).collect() if r.n}
        if not wanted:
            break
        accepted = F.array(*(F.lit(min(1.0, free[s] / wanted[s]) if s in wanted else 0.0) for s in shards))
        moved = F.transform("wish", lambda n, s: F.floor(
            n * F.get(accepted, F.col("best.to")) + F.least(_uniform(F.col("group"), s, F.lit(turn)), F.lit(1 - 1e-9))).cast("long"))
        groups = stored(wishes.withColumn("moved", F.transform(F.arrays_zip(F.col("wish"), moved.alias("m")), lambda x: F.least(x["wish"], x["m"])))
                        .select("group", F.transform("parts", lambda n, s: n - F.get("moved", s) + F.when(
                            s == F.col("best.to"), F.aggregate("moved", F.lit(0).cast("long"), lambda a, b: a + b)).otherwise(0)).alias("parts")))
    return groups, [max(0, room[s] - (held[s] or 0)) for s in shards]


def assign_shards(items: DataFrame, shards: int = 24) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (from 0 without gaps in each shard) to every item.

    `items` has a long column `group`: items of one group are linked; a null group has no
    links. Sizes of shards differ by one item at most. Repeated items are placed each; an empty
    table gives an empty result; columns already named shard or slot are replaced.
    """
    given = items.drop("shard", "slot")
    items, names = numbered(given)
    total = items.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    marked = items.withColumns({"group": F.col(names["group"]), "item": F.xxhash64(*items.columns, F.lit(1))})
    start = F.pmod("item", F.lit(shards))
    tallies = marked.where(F.col("group").isNotNull()).groupBy("group").agg(
        F.array(*(F.sum((start == s).cast("long")) for s in range(shards))).alias("parts"))
    groups, free = propagate(stored(tallies.where(F.aggregate("parts", F.lit(0).cast("long"), lambda a, b: a + b) > 1)), room)

    draw = _uniform(F.col("item"), F.lit(2))
    vacant = F.array(*(F.lit(f).cast("long") for f in free))
    linked = F.col("parts").isNotNull()
    # Within a shard, linked items stand between unlinked ones, 64 steps in all.
    step = F.when(linked, 16 + F.pmod("group", F.lit(8)) * 4 + F.pmod("item", F.lit(4))).otherwise(
        F.pmod("item", F.lit(16)) + F.when(_uniform(F.col("item"), F.lit(3)) < 0.5, 0).otherwise(48))
    placed = stored(marked.join(groups, "group", "left").withColumn("near", F.least(
        F.when(linked, _pick(F.col("parts"), draw)).otherwise(_pick(vacant, draw)), F.lit(shards - 1)))
        .withColumn("step", F.col("near") * 64 + step).drop("parts", "near"))
    ranked = rank_within(placed.withColumn("all", F.lit(0)), ["all"], F.col("step"), [F.col("group"), F.col("item")], shards * 64, "place")
    small, large = total // shards, total % shards
    edge = large * (small + 1)
    shard = F.when(F.col("place") < edge, F.floor(F.col("place") / (small + 1))).otherwise(
        large + F.floor((F.col("place") - edge) / max(1, small))).cast("int")
    slot = F.col("place") - F.col("shard") * small - F.least("shard", F.lit(large))
    return ranked.withColumn("shard", shard).withColumn("slot", slot).select(*items.columns, "shard", "slot").toDF(*given.columns, "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of equal length, copies of a text together where they fit."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                             F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), text_group().alias("group"))
    return assign_shards(items).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                       F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
