"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from specnorm.llm.token_counts import count_tokens, document_token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file")


def expected(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_made_up_texts_count_as_in_the_library(spark):
    random.seed(7)
    parts = ["'", "'s", "'re", "ll", " ", "  ", "\n", "\t", "a", "The", " house", "12", "é", "!?", "日本", "'d", "🙂",
             "<|endoftext|>", "<|endof", "▁", " ", "՘", "thnttion"]
    texts = ["".join(random.choices(parts, k=random.randrange(15))) for _ in range(2000)]
    texts += [None, "", "a" * 50_000, "word " * 300_000, " " * 3000, "<|endoftext|>"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in count_tokens(frame, VOCABULARY).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == expected(texts)
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 512) for r in got.values())


def test_empty_table_repeats_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a b", 5, "x"), (1, "a b", 5, "x"), (None, None, None, None)],
                                  "doc_id long, text string, n_tokens int, `odd.name` string")
    assert count_tokens(frame.limit(0), VOCABULARY).count() == 0
    rows = count_tokens(frame, VOCABULARY).orderBy("n_tokens").collect()
    assert [r.n_tokens for r in rows] == [0, 2, 2]
    assert rows[2]["odd.name"] == "x"


def test_whole_document_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, folder).select("doc_id", F.col("n_tokens")).collect()}
    assert got == dict(zip(texts, expected(texts.values())))
