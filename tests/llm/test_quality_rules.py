"""Text measures against a plain count, and the verdicts against labelled documents."""

import os
import random
import re
from collections import Counter

from specnorm.llm.quality_rules import apply_rules, document_quality_rules, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    random.seed(11)
    parts = ["a", "a", "b", "é#", " ", " ", " ", "\n", "\n", "\r", "\t", " ", "日本", "x y z", "|", "\x0b"]
    texts = ["".join(random.choices(parts, k=random.randrange(60))) for _ in range(800)] + [None, "", "\n", "a b c " * 90_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in measure(frame).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_each_source_sets_its_own_norm(spark):
    random.seed(1)
    word = lambda n: "".join(random.choices("abcdefgh", k=n))
    prose = [(i, "en", "news", " ".join(word(random.randrange(3, 8)) for _ in range(80))) for i in range(150)]
    tables = [(1000 + i, "en", "tables", " ".join(word(5) + " |" * random.randrange(2) for _ in range(80))) for i in range(150)]
    odd = [(5000, "en", "news", tables[0][3]), (5001, None, None, prose[0][3]), (5002, "en", "news", None), (5003, "en", "news", "too short")]
    frame = spark.createDataFrame(prose + tables + odd, "doc_id long, lang string, source string, text string")
    kept = {r.doc_id: r.kept for r in apply_rules(frame).collect()}
    assert all(kept[r[0]] for r in prose + tables) and kept[5001]
    assert not kept[5000] and not kept[5002] and not kept[5003]
    assert apply_rules(frame.limit(0)).count() == 0


def test_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = document_quality_rules(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in rows.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts[0, False] > counts.get((0, True), 0)
