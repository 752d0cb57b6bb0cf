"""Find passages of a benchmark in documents by multi-pattern search with block shifts.

The patterns are all runs of 13 consecutive words of the benchmark's items. A table gives for
each block of two words how far the search may jump: a block that no pattern holds rules out
every window around it. Where the block could end a pattern, a bucket of patterns with the
same last and first block is looked up, and a word-by-word comparison confirms.

Words, not characters, are the alphabet, and many stretches of a text are searched side by
side with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from specnorm.llm import textbytes
from specnorm.llm.frames import for_arrow, stored

#: Words of a pattern.
WINDOW = 13
#: Benchmark text searched for in one pass. A larger benchmark takes several passes.
PASS_BYTES = 3 << 20
#: Words that one search lane covers.
LANE = 128


class Patterns(NamedTuple):
    """Patterns of one length, ordered by bucket, and the items that hold each."""

    length: int
    words: np.ndarray
    buckets: np.ndarray
    shifts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


def _blocks(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the one or two words that end at each position."""
    return hashes[at] if size == 1 else textbytes.mix(hashes[at - 1] * textbytes.BASE + hashes[at])


def build_patterns(items: list[Row], window: int = WINDOW) -> tuple[list[Patterns], list[str | None]]:
    """Search tables for items of (item_id, text), one for each pattern length."""
    texts = [(x[1] or "").encode() for x in items]
    data = textbytes.LOWER[np.frombuffer(b"".join(texts), np.uint8)]
    first, end, before = textbytes.words(data, np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64), textbytes.ALPHANUMERIC)
    hashes = textbytes.word_hashes(data, first, end)
    count = np.diff(before)
    tables = []
    for length in np.unique(np.minimum(count[count > 0], window)).tolist():
        own = np.flatnonzero(np.minimum(count, window) == length)
        starts = np.concatenate([np.arange(before[i], before[i + 1] - length + 1) for i in own])
        owner = np.repeat(own, count[own] - length + 1)
        words, which = np.unique(hashes[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
        size = min(2, length)
        flat, rows = words.ravel(), np.arange(len(words)) * length
        buckets = textbytes.mix(_blocks(flat, rows + length - 1, size) * textbytes.BASE + _blocks(flat, rows + size - 1, size))
        order = np.argsort(buckets, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[which.ravel()], owner], 1), axis=0)
        bits = max(12, int(len(words) * length * 8).bit_length())
        shifts = np.full(1 << bits, length - size + 1, np.uint8)
        for j in range(size - 1, length):
            slots = _blocks(flat, rows + j, size) & np.uint64(len(shifts) - 1)
            np.minimum.at(shifts, slots.astype(np.int64), length - 1 - j)
        tables.append(Patterns(length, words[order], buckets[order], shifts, np.searchsorted(pairs[:, 0], np.arange(len(words) + 1)), pairs[:, 1]))
    return tables, [None if x[0] is None else str(x[0]) for x in items]


def search(hashes: np.ndarray, before: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word of every occurrence within one text, and the pattern found there."""
    length, size = patterns.length, min(2, patterns.length)
    mask = np.uint64(len(patterns.shifts) - 1)
    at = np.arange(length - 1, len(hashes), LANE)
    until = np.minimum(at + LANE, len(hashes))
    found = []
    while len(at):
        jump = patterns.shifts[(_blocks(hashes, at, size) & mask).astype(np.int64)]
        found.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        going = at < until
        at, until = at[going], until[going]
    last = np.concatenate(found) if found else np.zeros(0, np.int64)
    start = last - length + 1
    one_text = np.searchsorted(before, start, "right") == np.searchsorted(before, last, "right")
    last, start = last[one_text], start[one_text]
    keys = textbytes.mix(_blocks(hashes, last, size) * textbytes.BASE + _blocks(hashes, start + size - 1, size))
    low, high = np.searchsorted(patterns.buckets, keys), np.searchsorted(patterns.buckets, keys, "right")
    hit_start, hit_pattern = [], []
    while len(start):  # each candidate meets the patterns of its bucket in turn
        left = low < high
        start, low, high = start[left], low[left], high[left]
        same = (hashes[start[:, None] + np.arange(length)] == patterns.words[low]).all(axis=1)
        hit_start.append(start[same])
        hit_pattern.append(low[same])
        low = low + 1
    return np.concatenate(hit_start or [start]), np.concatenate(hit_pattern or [low])


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    n_words: words of digits, ASCII letters in either case and non-ASCII characters.
    hit_runs: runs [first, end) of words inside an occurrence of `window` consecutive words of
    an item; a shorter item counts as a whole. items: ids of the items found, as sorted text.

    Null and empty texts have no words and no hits. Items without words are never found; items
    with a null id mark words but are not listed. Repeated items and documents are each kept. An
    empty benchmark finds nothing. Columns already named like a result column are replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64(item_id, item_text), F.lit(passes))
    source, kept = for_arrow(documents, text, ("n_words", "hit_runs", "items"), keep_text)
    frame = source.select("*", F.lit(0).cast("long").alias("n_words"),
                          F.array().cast("array<struct<first:bigint,end:bigint>>").alias("hit_runs"),
                          F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        tables = build_patterns(benchmark.where(part == k).select(item_id, item_text).collect(), window)
        frame = frame.mapInArrow(_marker(*tables), frame.schema)
        if k + 1 < passes:  # so that a task holds the table of one pass only
            frame = stored(frame)
    return frame.drop("text").toDF(*kept, "n_words", "hit_runs", "items").withColumn("items", F.array_sort(F.array_distinct("items")))


def _marker(tables: list[Patterns], names: list[str | None]):
    labels = np.array(names, object)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbytes.slices(batches):
            data = textbytes.LOWER[data]
            first, end, before = textbytes.words(data, offsets, textbytes.ALPHANUMERIC)
            hashes = textbytes.word_hashes(data, first, end)
            runs, items = rows.column("hit_runs"), rows.column("items")
            earlier = runs.flatten()
            owner = np.repeat(np.arange(len(rows)), runs.value_lengths().to_numpy(zero_copy_only=False))
            depth = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(depth, earlier.field("first").to_numpy() + before[owner], 1)
            np.add.at(depth, earlier.field("end").to_numpy() + before[owner], -1)
            pairs = [np.zeros((0, 2), np.int64)]
            for table in tables:
                start, pattern = search(hashes, before, table)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + table.length, -1)
                held = np.diff(table.item_offsets)[pattern]
                within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
                item = table.items[np.repeat(table.item_offsets[pattern], held) + within]
                document = np.searchsorted(before, np.repeat(start, held), "right") - 1
                pairs.append(np.unique(np.stack([document, item], 1), axis=0))
            hit = np.r_[False, np.cumsum(depth)[:-1] > 0, False]
            cut = before[1:-1]
            begins, ends = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
            cut = cut[(cut > 0) & (cut < len(hashes))]
            begins[cut], ends[cut - 1] = hit[1:-1][cut], hit[1:-1][cut - 1]
            begin, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            text_of = np.searchsorted(before, begin, "right") - 1
            found = np.concatenate(pairs)
            found = found[[labels[i] is not None for i in found[:, 1]]]
            old = np.repeat(np.arange(len(rows)), items.value_lengths().to_numpy(zero_copy_only=False))
            where = np.r_[old, found[:, 0]]
            order = np.argsort(where, kind="stable")
            labelled = np.r_[np.array(items.flatten().to_pylist(), object), labels[found[:, 1]]][order]
            new_runs = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text_of, np.arange(len(rows) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(begin - before[text_of]), pa.array(stop - before[text_of])], ["first", "end"]))
            new_items = pa.ListArray.from_arrays(pa.array(np.searchsorted(where[order], np.arange(len(rows) + 1)), pa.int32()),
                                                 pa.array(labelled.tolist(), pa.string()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-3], pa.array(np.diff(before)), new_runs, new_items], names=rows.schema.names)

    return mark


def with_verdict(found: DataFrame) -> DataFrame:
    """Add n_hit, the words in hit runs, and contaminated: at least one word in twenty is hit."""
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages and from which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_verdict(find_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
