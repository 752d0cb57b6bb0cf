"""Mix a corpus to target shares of several dimensions at once, by iterative proportional fitting.

Documents are tallied into cells, one for each combination of source, language and topic. Cell
weights are then raked: scaled to the target shares of one dimension after another until all
hold together. A document is drawn with a probability in proportion to its cell's weight, so the
expected tokens of the sample have the target shares in every dimension.

Weights grow with rarity, and the largest one sets the rate for all. So that a handful of documents
can't thin out the whole corpus, rare values share one value, and the rate follows the mean of the
largest weights, taken over a fixed share of all tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specnorm.llm.frames import numbered, quoted, stored

#: Cells that may be sent to every task; more are joined by shuffling.
BROADCAST_CELLS = 50_000
#: The value of a dimension where a row has none, and the one that rare values share.
NONE = "(none)"
OTHERS = "(others)"
#: Least share of all tokens of a value that is weighted by itself.
LEAST_SHARE = 0.01
#: Share of all tokens whose mean weight, over the largest weights, gives a probability of 1.
TOP_SHARE = 0.01

#: Topics by what a text mentions, first match first.
TOPICS = {
    "legal": r"(?i)\blicen[cs]e|copyright|all rights reserved",
    "contact": r"[\w.]+@[\w-]+\.\w|\+\d[\d ()-]{7,}",
    "web": r"https?://|www\.",
    "table": r" \| ",
}


def topic(text: str = "text") -> Column:
    """The first topic whose pattern a text matches, else `general`."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(quoted(text).rlike(pattern), name).otherwise(found)
    return found


def common_values(cells: DataFrame, name: str) -> list[str]:
    """The values of a dimension to weight by themselves; all others are to share one.

    These are the values with at least LEAST_SHARE of all tokens. Where the others have less than
    that together, the smallest of these joins them.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    sums = cells.groupBy(name).agg(F.sum("tokens").alias("n")).where((F.col("n") > 0) & (F.col("n") >= LEAST_SHARE * total))
    found = sorted((r.n, r[name]) for r in sums.collect())
    rest = cells.where(~F.col(name).isin([v for _, v in found])).agg(F.sum("tokens")).first()[0] or 0.0
    return [v for _, v in found[0 < rest < LEAST_SHARE * total:]]


def tempered_targets(cells: DataFrame, dimensions: list[str], power: float) -> dict[str, DataFrame]:
    """For each dimension its observed token shares to the given power, scaled to add up to 1.

    A power of 1 keeps the mix, 0 makes all values equal.
    """
    targets = {}
    for name in dimensions:
        raised = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share")).where("share > 0")
        total = raised.agg(F.sum("share")).first()[0] or 1.0
        targets[name] = raised.withColumn("share", F.col("share") / total)
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, turns: int = 30) -> DataFrame:
    """Add a weight to every cell such that weighted tokens have the target shares.

    `cells` has a column for each dimension and `tokens`. A target has the dimension's column and
    `share`. Stops when every share is within `tolerance` of its target, relative to it. Values
    without a target get no weight; targets that no cell can meet are left out.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(turns):
        off = []
        for name, target in targets.items():
            now = cells.groupBy(name).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now")).where("now > 0")
            factor = now.join(target, name).select(name, (F.col("share") * total / F.col("now")).alias("factor"))
            off.append(f"off_{name}")
            cells = (cells.join(factor, name, "left").withColumn("factor", F.coalesce("factor", F.lit(0.0)))
                     .withColumn("weight", F.col("weight") * F.col("factor")).withColumn(off[-1], F.abs(F.col("factor") - 1)).drop("factor"))
        cells = stored(cells)
        worst = cells.where("weight > 0").agg(F.max(F.greatest(F.lit(0.0), *off))).first()[0] or 0.0
        cells = cells.drop(*off)
        if worst <= tolerance:
            break
    return cells


def calibrated_probabilities(items: DataFrame, dimensions: list[str], power: float = 0.9, seed: int = 1,
                             tokens: str = "tokens") -> DataFrame:
    """Add `probability` and `sampled` to items that carry their tokens and the dimensions.

    The cells with the largest weights are kept whole; the others are thinned in proportion. The
    draw depends on the row's other columns and the seed alone, so equal rows share it and a
    repeated run gives the same sample. Nulls in a dimension are a value of their own; values with
    few tokens are weighted as one; items without tokens follow their cell; a cell without any
    tokens is kept whole. Columns already named like a result column are replaced.
    """
    given = items.drop("probability", "sampled")
    items, names = numbered(given)
    keys = [f"cell_{i}" for i in range(len(dimensions))]
    labelled = items.select("*", *(F.coalesce(F.col(names[d]).cast("string"), F.lit(NONE)).alias(k) for d, k in zip(dimensions, keys)))
    cells = stored(labelled.groupBy(*keys).agg(F.sum(names[tokens]).cast("double").alias("tokens")))
    joined = {k: F.when(F.col(k).isin(common_values(cells, k)), F.col(k)).otherwise(OTHERS) for k in keys}
    cells = stored(cells.withColumns(joined).groupBy(*keys).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    weighted = rake(cells, tempered_targets(cells, keys, power))
    total = weighted.agg(F.sum("tokens")).first()[0] or 1.0
    parts = F.round(F.col("tokens") / total * 1e9).cast("long")
    edge, n_cells = weighted.agg(F.percentile("weight", F.lit(1 - TOP_SHARE), parts), F.count("*")).first()
    above = F.greatest(F.col("weight") - F.lit(edge), F.lit(0.0)) * F.col("tokens")
    top = (edge or 1.0) + (weighted.agg(F.sum(above)).first()[0] or 0.0) / (TOP_SHARE * total)
    rates = weighted.select(*keys, F.least(F.lit(1.0), F.col("weight") / top).alias("probability"))
    rows = labelled.withColumns(joined).join(F.broadcast(rates) if n_cells <= BROADCAST_CELLS else rates, keys, "left")
    draw = F.pmod(F.xxhash64(F.lit(seed), *items.columns), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (rows.withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .withColumn("sampled", draw < F.col("probability")).select(*items.columns, "probability", "sampled")
            .toDF(*given.columns, "probability", "sampled"))


def n_words(text: str = "text") -> Column:
    """Words of a text, as the measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(quoted(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability in a flatter mix of sources, languages and topics, and the draw."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = stored(documents.select("doc_id", "source", "lang", topic().alias("topic"), n_words().alias("tokens")))
    return calibrated_probabilities(items, ["source", "lang", "topic"])
