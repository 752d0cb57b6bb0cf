"""Near-duplicate components against all pairs compared in plain Python."""

import math
import os
import random
import re

from specnorm.llm import near_duplicates
from specnorm.llm.components import connected_components
from specnorm.llm.near_duplicates import near_duplicate_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    by_shingle = {}
    for k, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(k)
    pairs = {(a, b) for ks in by_shingle.values() for a in ks for b in ks if a < b}
    for a, b in pairs:
        same = len(sets[a] & sets[b])
        if 100 * same >= 85 * (len(sets[a]) + len(sets[b]) - same):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {k: (len(sets[k]), find(k), find(k) == k) for k in texts}


def test_all_pairs_give_the_same_components(spark, monkeypatch):
    random.seed(9)
    word = lambda: random.choice("abcdefghijklmnopqrstuvwxyz") + str(random.randrange(30))
    base = [[word() for _ in range(200)] for _ in range(6)]
    texts = [None, "", " \n", "one", "One", "a b c d", "a  b c D", "a b c", "a b c d e", "long " * 60_000]
    for k in range(500):
        w = list(base[k % 3 if k % 2 else k % 6])
        for _ in range(random.choice([0, 1, 2, 3, 4, 8])):
            w[random.randrange(len(w))] = word()
        texts.append(" ".join(w))
    texts = dict(enumerate(texts))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for leaf, levels in ((128, 4), (16, 1)):  # the second leaves large nodes to be compared in blocks
        monkeypatch.setattr(near_duplicates, "LEAF", leaf)
        monkeypatch.setattr(near_duplicates, "LEVELS", levels)
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_components(frame).collect()}
        assert got == plain(texts)


def test_few_similar_pairs_share_too_few_tokens():
    n = near_duplicates.TOKENS
    for similarity in (0.8, 0.85, 0.9):
        least = math.ceil(near_duplicates.least_share(similarity) * n)
        assert sum(math.comb(n, k) * similarity ** k * (1 - similarity) ** (n - k) for k in range(least)) < 2e-5


def test_odd_rows(spark):
    frame = spark.createDataFrame([(5, "a b", "x"), (5, "a b", "x"), (None, "a b", None), (7, "A b", "y")], "doc_id long, text string, id string")
    assert sorted(tuple(r) for r in near_duplicate_components(frame).where("doc_id is not null").collect()) == [(5, 1, 5, True)] * 2 + [(7, 1, 5, False)]
    assert near_duplicate_components(frame.limit(0)).count() == 0


def test_long_path_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in frame.collect()}
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicate_components(frame).collect()} == plain(texts)
