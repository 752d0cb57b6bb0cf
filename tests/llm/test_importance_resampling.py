"""Resampling: exact top-k cut, and held-out accuracy on labelled documents."""

import os
import random

from pyspark.sql import functions as F

from specnorm.llm.importance_resampling import clean_labels, kth_largest, resample


def test_kth_largest_equals_sorting(spark):
    random.seed(4)
    values = [random.choice([random.gauss(0, 1), 5.0, -1e6]) for _ in range(3000)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(frame, "v", k, 16) for k in (1, 900, 1500, 3000)] == [sorted(values, reverse=True)[k - 1] for k in (1, 900, 1500, 3000)]


def test_rare_and_missing_texts(spark):
    frame = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "a b", None)], "doc_id long, text string, k string")
    labels = spark.createDataFrame([(1, True), (2, None)], "doc_id long, target boolean")
    assert [r.log_weight for r in resample(frame, labels).collect()] == [0.0] * 4
    assert resample(frame.limit(0), labels.limit(0)).count() == 0
    assert resample(frame, labels.limit(0)).where("sampled").count() == 4


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    drawn = resample(documents, clean_labels(labels).where("doc_id % 4 > 0"))
    held_out = drawn.join(labels.where("doc_id % 4 = 0"), "doc_id")
    kept = {(r.quality, r.toxic): r.kept for r in held_out.groupBy("quality", "toxic").agg(F.avg(F.col("sampled").cast("int")).alias("kept")).collect()}
    assert kept[1, 0] > 0.97 and kept[0, 0] < 0.4 and kept[1, 1] < 0.6
