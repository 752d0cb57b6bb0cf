"""The stages together: clean documents stay, copies, junk and benchmark texts go."""

import os

import corpus_pipeline
from specnorm.llm.decontamination import benchmark_contamination


def test_stages_on_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("a.b", corpus_pipeline.F.lit(1))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = corpus_pipeline.stored(stage(spark, docs, folder))
        assert kept.columns == docs.columns + ["shard", "slot"] * (k == 4)
        assert kept.count() > 0.6 * docs.count() and kept.select(*corpus_pipeline._columns(docs)).exceptAll(docs).isEmpty()
        assert k != 1 or kept.select("text").distinct().count() == kept.count()
        assert k != 4 or kept.count() == docs.count()
        docs = kept
    dirty = benchmark_contamination(spark, folder).where("contaminated").select("doc_id")
    assert docs.join(dirty, "doc_id").isEmpty()


def test_copies_that_are_four_fifths_alike_go(spark):
    texts = []
    for k in range(10):  # 50 shingles each, of which the copy has 45: a similarity of 0.82
        words = [f"w{k}x{i}" for i in range(54)]
        texts += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:25] + ["other"] + words[26:]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 20, 2))


def test_rows_without_an_id_of_their_own_have_a_slot_each(spark):
    rows = [(None, f"text {i}") for i in range(200)] + [(7, f"other {i}") for i in range(50)] + [(8, "same")] * 30 + [(None, None)] * 8
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = corpus_pipeline.shard(spark, docs, "")
    assert placed.drop("shard", "slot").exceptAll(docs).isEmpty()
    sizes = [0] * 24
    for r in placed.collect():
        sizes[r.shard] += 1
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert {(r.shard, r.slot) for r in placed.collect()} == {(s, i) for s in range(24) for i in range(sizes[s])}


def test_stages_on_empty_and_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "a b", None, "s", 3)], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), folder).count() == 0
        assert stage(spark, odd, folder).count() > 0
