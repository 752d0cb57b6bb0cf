"""Tables whose columns are named like an operator's own, or whose ids repeat."""

import pytest

import corpus_pipeline
from specnorm.llm.mixing import calibrated_probabilities
from specnorm.llm.quality_rules import apply_rules
from specnorm.llm.repeated_passages import remove_repeats
from specnorm.llm.secret_scan import findings_by_path, update_ledger
from specnorm.llm.sharding import assign_shards

#: Names that operators use inside, or for their results.
NAMES = ["item", "step", "place", "all", "parts", "n_words", "items", "hit_runs", "log_weight", "sampled", "k", "probability", "spans", "found_blob",
         "language", "cell_0", "tokens", "weight", "key", "id", "group", "n", "rule", "c0", "c1", "a.b", "kept", "component_id", "topic", "draw", "low_word_length"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [f"text number {i} says " + " ".join(f"w{i * j % 97}" for j in range(70)) for i in range(40)]
    rows = [(i, t, "en", "s", *(f"{n} {i}" for n in NAMES)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES])


def values(frame, columns):
    return {tuple(r) for r in frame.toDF(*(f"x{i}" for i in range(len(frame.columns)))).select(*(f"x{frame.columns.index(c)}" for c in columns)).collect()}


def test_stages_return_every_column_unchanged(spark, documents, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", "unrelated words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, documents, str(tmp_path))
        assert found.columns[: len(documents.columns)] == documents.columns
        kept = values(found, documents.columns)
        assert kept <= values(documents, documents.columns) and len(kept) > 30


def test_operators_keep_columns_named_like_their_own(documents):
    scanned = findings_by_path(documents, update_ledger(documents))
    ruled = apply_rules(documents, language="language", source="source")
    mixed = calibrated_probabilities(documents.drop("tokens").withColumn("tokens", corpus_pipeline.F.lit(5)), ["source", "language"])
    sharded = assign_shards(documents.drop("group").withColumn("group", corpus_pipeline.F.col("doc_id")), 3)
    for found, replaced in ((scanned, {"blob", "findings"}), (ruled, {"n_words", "kept"}), (mixed, {"tokens", "probability", "sampled"}), (sharded, {"group"})):
        own = [c for c in documents.columns if c not in replaced | {"text"}]
        assert values(found, own) == values(documents, own)


def test_shared_ids_lose_no_text(spark):
    common, own = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    other = " ".join(f"c{i}" for i in range(60))
    rows = [(1, common), (2, common), (2, own), (3, own + " more"), (4, other), (4, other), (None, common), (None, other), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(t.split()[0][0] for t in left if t) == ["a", "b", "c"] and None in left and "" in left

    passages = spark.createDataFrame([(1, common), (2, common + " x"), (3, common), (3, own), (None, common)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeats(passages).collect())
    assert kept == [(0, common), (1, common), (2, " x"), (3, common), (3, own)]
