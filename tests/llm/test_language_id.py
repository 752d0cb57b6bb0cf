"""Language identification: held-out accuracy, window cover, and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from specnorm.llm import language_id
from specnorm.llm.language_id import STEP, WINDOW, document_languages, fit_languages, identify, windows, windows_before


def test_windows_cover_every_run_once():
    texts = [b"", b"a" * (STEP + 1), bytes(range(97, 123)) * 20]
    offsets = np.cumsum([0, *map(len, texts)])
    before = windows_before(offsets)
    found, owner, size = windows(np.frombuffer(b"".join(texts), np.uint8), offsets, before, np.arange(before[-1]))
    assert np.bincount(owner, size).tolist() == [0, *map(len, texts[1:])]
    assert b"".join(w.tobytes()[:n] for w, n in zip(found[owner == 2], size[owner == 2], strict=True)) == texts[2]
    assert found.shape[1] == WINDOW and found[1].tobytes() == b"a" + bytes(WINDOW - 1)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(known, "doc_id").where("held_out and lang_pred <> 'und'")
    right = {r.lang: r.right for r in found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()}
    assert len(right) == 4 and min(right.values()) > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat sat on the mat", "en", 1), (2, "der hund und die katze", "de", 2), (3, None, "de", 3), (4, "", None, 4),
            (5, "12 + 34 = 46", "en", 5), (5, "der hund " * 60_000, None, 6), (None, "the mat the cat", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    net = fit_languages(table)
    found = identify(table, net).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found) and set(found[0].asDict()) == {"doc_id", "lang", "lang_pred", "score"}
    assert identify(table.limit(0), net).count() == 0
    assert fit_languages(table.limit(0)) is None
    assert {r.lang_pred for r in identify(table, None).collect()} == {language_id.UNKNOWN}
