"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps. Its result is written
as Parquet and read again as the next stage's input, so a lost executor costs one stage at most.
Every column of the documents comes back unchanged, whatever its name. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specnorm.llm import decontamination, importance_resampling, mixing, near_duplicates, sharding
from specnorm.llm.frames import numbered, quoted, repeated_keys, stored


def _columns(docs: DataFrame) -> list:
    return [quoted(c) for c in docs.columns]


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resampling draws for a corpus like the good, non-toxic labelled ones.

    Null and empty texts are as likely as the usual text; equal rows stay or go together.
    """
    rows, names = numbered(docs)
    labels = importance_resampling.clean_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    drawn = importance_resampling.resample(rows, labels.withColumnRenamed("doc_id", names["doc_id"]), names["text"], names["doc_id"], keep_text=True)
    return drawn.where("sampled").select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is 80 % alike: the first by id, if ids are unique.

    Where documents lack an id or share one, a hash of the row tells them apart. Rows equal in
    every column then count as one. Null and empty texts are like no other and stay.
    """
    rows, names = numbered(docs)
    doc_id = F.col(names["doc_id"]).cast("long")
    unique = rows.where(doc_id.isNull()).isEmpty() and repeated_keys(rows, names["doc_id"]).isEmpty()
    keyed = rows.withColumn("key", doc_id if unique else F.xxhash64(*rows.columns))
    copies = near_duplicates.near_duplicate_components(keyed, "key", names["text"], similarity=0.8).where("not kept").select("key").distinct()
    kept = keyed.join(copies.hint("shuffle_hash"), "key", "left_anti")
    return (kept if unique else kept.dropDuplicates(["key"])).select(*rows.columns).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages.

    Null and empty texts repeat nothing. Each of several equal rows is judged alike.
    """
    rows, names = numbered(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.with_verdict(decontamination.find_passages(rows, benchmark, names["text"], keep_text=True))
    return found.where("not contaminated").select(*rows.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out common sources, languages and topics towards a slightly flatter mix.

    Null sources and languages are values of their own; null and empty texts follow their
    source and language; equal rows stay or go together.
    """
    rows, names = numbered(docs)
    items = rows.withColumns({"topic": mixing.topic(names["text"]), "tokens": mixing.n_words(names["text"])})
    mixed = mixing.calibrated_probabilities(items, [names["source"], names["lang"], "topic"], power=0.95)
    return mixed.where("sampled").select(*rows.columns).toDF(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot: 24 shards of equal length. Every row has a slot of its own, whatever its id."""
    kept = docs.drop("shard", "slot")
    rows = kept.withColumn("__row", F.xxhash64(*_columns(kept)))
    placed = sharding.assign_shards(rows.select("__row", sharding.text_group().alias("group")))
    places = placed.groupBy("__row").agg(F.collect_list(F.struct("shard", "slot")).alias("__places"))
    # Equal rows take the places of their common hash in turn.
    turn = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    found = rows.withColumn("__turn", turn).join(places.hint("shuffle_hash"), "__row")
    return found.withColumn("__place", F.get("__places", F.col("__turn") - 1)).select(*_columns(kept), "__place.shard", "__place.slot")


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
