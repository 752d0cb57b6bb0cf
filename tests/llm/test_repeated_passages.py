"""Removed bytes against a dictionary of all 100-byte strings."""

import os
import random

import numpy as np

from specnorm.llm import repeated_passages
from specnorm.llm.repeated_passages import remove_repeats, trie_groups


def plain(texts):
    seen, out = set(), {}
    for key in sorted(texts):
        raw = (texts[key] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(raw), bytes(b for b, g in zip(raw, gone) if not g), spans)
    return out


def found(frame):
    return {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in remove_repeats(frame).collect()}


def test_equals_a_dictionary_of_strings(spark, monkeypatch):
    random.seed(8)
    some = lambda n: "".join(random.choices("abcdé ", k=n))
    passages = [some(n) for n in (90, 99, 100, 101, 130, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, some(1_100_000)]
    texts += ["".join(random.choice([some(random.randrange(60)), random.choice(passages)]) for _ in range(6)) for _ in range(250)]
    texts += [texts[20], texts[21] + "x", texts[6][500_000:500_300]]
    texts = dict(enumerate(texts))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = plain(texts)
    for crowded in (2000, 3):
        monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
        assert found(frame) == want


def test_trie_orders_and_groups():
    strings = [bytes(random.Random(i % 30).choices(b"ab", k=12)) for i in range(100)]
    groups = trie_groups(strings)
    assert [strings[g[0]] for g in groups] == sorted(set(strings)) and sorted(sum(groups, [])) == list(range(100))


def test_strings_that_differ_early():
    data = np.frombuffer(b"a" * 100 + b"b" * 100 + b"a" * 100 + bytes(8), np.uint8)
    assert repeated_passages.equal_strings(data, np.array([0, 100])).tolist() == [0, 1]
    assert repeated_passages.equal_strings(data, np.array([0, 100, 200])).tolist() == [0, 1, 0]


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, "x" * 120, "k"), (None, "x" * 120, None), (2, None, "k")], "doc_id long, text string, id string")
    assert found(frame)[None] == (120, b"x" * 120, 0) and found(frame)[1][1] == b"x" * 0 + b"x" * (120 - 119)
    assert found(frame.limit(0)) == {}


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    assert found(frame) == plain({r.doc_id: r.text for r in frame.collect()})
