"""Benchmark search against a plain scan of every window."""

import hashlib
import os
import random
import re

from specnorm.llm import decontamination
from specnorm.llm.decontamination import benchmark_contamination, find_passages, with_verdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(texts, items):
    """Per text: words, hit words, sorted ids of the items found."""
    windows = {}
    for key, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(key))
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_search_equals_a_plain_scan(spark, monkeypatch):
    random.seed(3)
    some = lambda n: " ".join(random.choice(["a", "B", "c", "é", "7"]) for _ in range(n))
    items = [(i, some(random.choice([1, 2, 5, 12, 13, 14, 30]) if i > 2 else 40)) for i in range(12)]
    items = [x for x in items if len(words(x[1])) > 4] + [(50, None), (51, ""), (2, items[2][1]), (52, "x-y Z")]
    texts = [some(random.randrange(60)) for _ in range(150)] + [None, "", "x y z", items[0][1] + "," + items[1][1]]
    texts += [some(400) + " " + items[0][1].upper() + " " + some(200), items[0][1][:30], items[0][1][30:]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 40):  # one pass, then several over parts of the benchmark
        monkeypatch.setattr(decontamination, "PASS_BYTES", max(size, 150))
        found = find_passages(frame, bench)
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
        rows = with_verdict(found).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == plain(texts, items)


def test_empty_tables_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x")], "doc_id long, text string, items string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r["items"]) for r in find_passages(frame, bench).collect()] == [(), ()]
    assert find_passages(frame.limit(0), frame.selectExpr("doc_id item_id", "text")).count() == 0


def test_document_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = {d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0 and 20 * h >= n)
            for d, (n, h, i) in zip(texts, plain(texts.values(), items))}
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_contamination(spark, folder).collect()}
    assert got == want and any(w[4] for w in want.values())
