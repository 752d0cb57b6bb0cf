"""Select documents like a target by importance resampling over hashed n-grams.

Words and pairs of words are hashed into a fixed number of buckets. One generative model counts
the buckets of target texts, another those of raw texts. A document's importance is the
ratio of its probabilities under the two. Gumbel noise on the logarithms and a cut after the
k-th largest draw k documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specnorm.llm import textbytes
from specnorm.llm.frames import for_arrow, quoted, stored

BUCKETS = 1 << 18
#: Labelled documents that the models are fitted on; their ids are sent to every task.
LABELLED_DOCUMENTS = 50_000

PUNCTUATION = textbytes.NOT_BLANK & ~textbytes.ALPHANUMERIC
PUNCTUATION[65:91] = False


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, mark run and pair of neighbours, and the text it belongs to."""
    data = textbytes.LOWER[data]
    words = textbytes.words(data, offsets, textbytes.ALPHANUMERIC)
    marks = textbytes.words(data, offsets, PUNCTUATION)
    first, end = np.r_[words[0], marks[0]], np.r_[words[1], marks[1]]
    order = np.argsort(first, kind="stable")
    first, end = first[order], end[order]
    hashes = textbytes.word_hashes(data, first, end)
    before = np.searchsorted(first, offsets)
    pairs, at = textbytes.runs_of(hashes, before, 2)
    grams = np.r_[hashes, pairs]
    text = np.searchsorted(before, np.r_[np.arange(len(hashes)), at], "right") - 1
    return (grams >> np.uint64(40)).astype(np.int64) % BUCKETS, text


def fit_models(labelled: DataFrame, is_target: str, text: str = "text") -> np.ndarray:
    """Log ratio of target to raw rate for every bucket, from labelled documents.

    All of them are counted for the raw model and those with `is_target` for the target model, a
    document once for each bucket it has. Tasks send one row for each bucket they saw.
    """
    source = labelled.select(quoted(text).alias("text"), quoted(is_target).alias("target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for rows, data, offsets in textbytes.slices(batches):
            buckets, owner = _ngrams(data, offsets)
            owner, buckets = np.divmod(np.unique(owner * BUCKETS + buckets), BUCKETS)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[rows.column("target").to_numpy(zero_copy_only=False)[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])

    counted = source.mapInArrow(count, "bucket long, raw long, target long")
    counts = np.zeros((2, BUCKETS))
    seen = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    counts[:, seen["bucket"].to_numpy()] = seen["raw"].to_numpy(), seen["target"].to_numpy()
    return significant_ratio(*counts)


def significant_ratio(raw: np.ndarray, target: np.ndarray, errors: float = 3.0, least: float = 0.7) -> np.ndarray:
    """Log ratio of target to raw rate, or 0 where it is below `least` or may be chance.

    The usual bucket has ratio 1, so a text's length makes it neither likely nor unlikely. Words
    too rare to tell, such as names that only one text has, weigh nothing either.
    """
    if not target.any():
        return np.zeros(len(raw))
    rate = target / np.maximum(raw, 1)
    order = np.argsort(rate)
    usual = rate[order[np.searchsorted(np.cumsum(raw[order]), raw.sum() / 2)]] or target.sum() / raw.sum()
    expected = raw * usual
    ratio = np.log(target + 0.5) - np.log(expected + 0.5)
    return np.where((np.abs(ratio) >= least) & (np.abs(target - expected) >= errors * np.sqrt(expected + 1)), ratio, 0.0)


def score(documents: DataFrame, ratio: np.ndarray, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add log_weight, the log of a text's importance; 0 for a text without words."""
    source, kept = for_arrow(documents, text, ("log_weight",), keep_text)
    schema = source.drop("text").schema.add("log_weight", "double")
    ratio = ratio.astype(np.float32)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbytes.slices(batches):
            buckets, owner = _ngrams(data, offsets)
            weight = np.bincount(owner, ratio[buckets], len(rows)).astype(float)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(weight)], names=schema.names)

    return source.mapInArrow(add, schema).toDF(*kept, "log_weight")


def gumbel(seed: int, *columns: Column) -> Column:
    """Gumbel noise that depends on the seed and the row's columns alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, value: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value, by counting ever finer ranges instead of sorting the table."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        inside = rows.where(F.col(value).between(low, high))
        tally = sorted(inside.groupBy(place.alias("bin")).agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True)
        for _, n, least, most in tally:
            if k <= n:
                break
            k -= n
        if (least, most) == (low, high):
            return low
        low, high = least, most
    return low


def resample(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", miss: float = 0.005,
             seed: int = 1, keep_text: bool = False) -> DataFrame:
    """Add log_weight, sampled and k, the size of the sample; the text goes unless `keep_text`.

    `labels` has `key` and a boolean `target`; up to LABELLED_DOCUMENTS of its rows, by hash, fit
    both models. k is the number of documents at least as important as all but a share `miss` of
    the labelled target texts. Rows tied with the k-th are all sampled. Without target labels
    every document is. Null and empty texts weigh 1, as do texts of unknown words only.

    A row's draw depends on its key and text: rows without a key are drawn one by one, repeated
    rows together. An empty table gives an empty result. Columns already named like a result
    column are replaced.
    """
    documents = documents.drop("log_weight", "sampled", "k").withColumn("__row", F.xxhash64(quoted(key), quoted(text)))
    known = labels.where("target is not null").groupBy(quoted(key).alias("__key")).agg(F.min("target").alias("__target"))
    n = known.count()
    if n > LABELLED_DOCUMENTS:
        known = known.where(F.pmod(F.xxhash64("__key"), F.lit(1_000_000)) < int(1e6 * 0.98 * LABELLED_DOCUMENTS / n))
    marked = documents.join(F.broadcast(known), quoted(key) == F.col("__key"), "left").drop("__key")
    ratio = fit_models(marked.where("__target is not null"), "__target", text)
    scored = score(marked, ratio, text)
    draw = F.col("log_weight") + gumbel(seed, F.col("__row"))
    scored = stored(scored.withColumn("__draw", draw))
    lowest = scored.where("__target").agg(F.percentile_approx("log_weight", F.lit(miss), F.lit(100_000))).first()[0]
    k = scored.where(F.col("log_weight") >= lowest).count() if lowest is not None else scored.count()
    cut = kth_largest(scored, "__draw", k) if k else 0.0
    if keep_text:  # scoring again is cheaper than bringing the texts to the stored scores
        scored = score(documents, ratio, text, keep_text).withColumn("__draw", draw)
    return scored.select("*", (F.col("__draw") >= cut).alias("sampled"), F.lit(k).cast("long").alias("k")).drop("__draw", "__target", "__row")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Target rows are good and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("target"))


def document_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance of every document for a clean corpus, and whether the resampling draws it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return resample(documents, clean_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
