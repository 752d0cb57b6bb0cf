"""Raking against its defining property, and the drawn sample's shares."""

import random

import pytest
from pyspark.sql import functions as F

from specnorm.llm.mixing import calibrated_probabilities, rake


def test_weights_meet_every_target(spark):
    cells = spark.createDataFrame([("a", "x", 700.0), ("a", "y", 100.0), ("b", "x", 50.0), ("b", "y", 150.0), ("c", "x", 9.0)],
                                  "s string, l string, tokens double")
    targets = {"s": {"a": 0.5, "b": 0.4, "c": 0.1}, "l": {"x": 0.6, "y": 0.4}}
    frames = {k: spark.createDataFrame(list(v.items()), f"{k} string, share double") for k, v in targets.items()}
    rows = rake(cells, frames).collect()
    for name, shares in targets.items():
        for value, share in shares.items():
            assert sum(r.weight * r.tokens for r in rows if r[name] == value) / 1009 == pytest.approx(share, rel=2e-3)


def test_sample_has_the_flatter_mix(spark):
    random.seed(2)
    rows = [(i, random.choices(["big", "mid", None], [80, 15, 5])[0], random.choice("xy"), random.randrange(1, 9)) for i in range(20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    drawn = calibrated_probabilities(frame, ["source", "lang"], power=0.5)
    sums = {r.source: r.n for r in drawn.where("sampled").groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    root = {"big": 0.8 ** 0.5, "mid": 0.15 ** 0.5, None: 0.05 ** 0.5}
    for value, share in root.items():
        assert sums[value] / sum(sums.values()) == pytest.approx(share / sum(root.values()), abs=0.03)
    assert drawn.agg(F.max("probability")).first()[0] == 1.0 and drawn.count() == len(rows)


def test_a_rare_document_leaves_the_rate(spark):
    random.seed(4)
    rows = [(i, random.choices(["big", "mid", "low"], [80, 15, 5])[0], random.choices("xyz", [90, 8, 2])[0], 100) for i in range(20_000)]
    schema = "doc_id long, source string, lang string, tokens long"

    def kept_share(more):
        drawn = calibrated_probabilities(spark.createDataFrame(rows + more, schema), ["source", "lang"])
        return drawn.agg(F.sum(F.col("probability") * F.col("tokens")) / F.sum("tokens")).first()[0]

    alone = kept_share([])
    for more in ([(-1, "new", "q", 100)], [(-1, None, None, 5), (-2, "new", "x", 100)]):
        assert kept_share(more) == pytest.approx(alone, abs=0.01)


def test_empty_and_wordless_tables(spark):
    frame = spark.createDataFrame([(1, "a", "x", 0), (1, "a", "x", 0), (2, None, None, 0)], "doc_id long, source string, lang string, tokens long")
    assert calibrated_probabilities(frame.limit(0), ["source", "lang"]).count() == 0
    assert [r.sampled for r in calibrated_probabilities(frame, ["source", "lang"]).collect()] == [True] * 3
