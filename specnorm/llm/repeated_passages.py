"""Remove passages that occur earlier in the corpus, by sorting suffixes.

A full suffix array of a corpus is many times its size. But every 100-byte string holds an anchor
that its bytes alone determine, the smallest hash among its 32-byte parts, so equal strings meet
under equal anchors, and a few anchors stand for each text. The strings of one anchor are a run
of neighbouring starts. Runs that are equal as a whole are settled by their hashes. Only runs
that share an anchor but differ, as at the edges of a repeated passage, have their suffixes
sorted: multikey sorting on machine words to a shallow depth, then blind tries for the groups
that still agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specnorm.llm import textbytes
from specnorm.llm.frames import quoted, repeated_keys, stored

LENGTH, PART = 100, 32
#: Bytes sorted as machine words before tries take over.
SHALLOW = 32
#: Differing runs of one anchor beyond which their strings are dealt out one by one.
CROWDED = 2000
#: Parts in which the copies of one run are told apart.
PARTS = 64


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: first start, number of starts, anchor and run hash."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hashed = textbytes.mix(np.arange(1, 257, dtype=np.uint64))[data]
    for k in (1, 2, 4, 8, 16):
        hashed = textbytes.mix(hashed[:-k] * textbytes.BASE + hashed[k:]) if k == 16 else hashed[:-k] * (textbytes.BASE + np.uint64(2 * k)) + hashed[k:]
    whole = hashed[:n] * textbytes.BASE + hashed[PART : PART + n]
    whole = textbytes.mix((whole * textbytes.BASE + hashed[2 * PART : 2 * PART + n]) * textbytes.BASE + hashed[LENGTH - PART : LENGTH - PART + n])
    least, at = hashed, np.arange(len(hashed), dtype=np.int32)
    for k in (1, 2, 4, 8, 16, 32, LENGTH - PART + 1 - 64):  # smallest of 2, 4, ... 64 and at last 69 parts
        right = least[k:] < least[:-k]
        least, at = np.where(right, least[k:], least[:-k]), np.where(right, at[k:], at[:-k])
    inside = np.zeros(n + 1, bool)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        inside[begin : max(begin, end - LENGTH + 1)] = True
    change = np.r_[True, at[1:n] != at[: n - 1]]
    change[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(inside[:n] & (change | ~np.r_[False, inside[: n - 1]]))
    last = np.flatnonzero(inside[:n] & (np.r_[change[1:], True] | ~inside[1:]))
    shape = ((at[first] - first) * 128 + last - first).astype(np.uint64)
    return first, last - first + 1, hashed[at[first]], textbytes.mix((whole[first] * textbytes.BASE + whole[last]) * textbytes.BASE + shape)


def trie_groups(strings: list[bytes]) -> list[list[int]]:
    """Groups of equal strings, in order, from a trie that keeps only branching places."""
    size = len(strings[0])
    root: list = [None, [0]]  # a leaf: None and its members; a branch: place and children by byte
    for i in range(1, len(strings)):
        text, node = strings[i], root
        while node[0] is not None:  # blindly down to some leaf
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        if text == other:
            node[1].append(i)
            continue
        differ = size - (int.from_bytes(text) ^ int.from_bytes(other)).bit_length() // -8 * -1
        node = root
        while node[0] is not None and node[0] < differ:
            node = node[1][text[node[0]]]
        if node[0] == differ:
            node[1][text[differ]] = [None, [i]]
        else:
            node[:] = [differ, {other[differ]: list(node), text[differ]: [None, [i]]}]
    groups, waiting = [], [root]
    while waiting:
        place, held = waiting.pop()
        if place is None:
            groups.append(held)
        else:
            waiting += [held[b] for b in sorted(held, reverse=True)]
    return groups


def equal_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, the index of the first equal one in the order given."""
    first = np.arange(len(starts))
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    order, group = first, np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        if not len(order):
            break
        key = words[starts[order] + depth]
        by = np.lexsort((key, group))
        order, key, group = order[by], key[by], group[by]
        group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        several = np.bincount(group, minlength=1)[group] > 1
        order, group = order[several], group[several]
    raw = data.tobytes()
    for members in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
        members = np.sort(members)
        for equal in trie_groups([raw[s : s + LENGTH] for s in starts[members].tolist()]):
            first[members[equal]] = members[equal[0]]
    return first


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in textbytes.slices(batches):
        first, count, anchor, run = anchored_runs(data, offsets)
        text = np.searchsorted(offsets, first, "right") - 1
        yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(text)), pa.array(first - offsets[text]), pa.array(count.astype(np.int32)),
                                          pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))], names=["id", "start", "n", "anchor", "run"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open run; those of a crowded anchor string by string."""
    names = ["route", "id", "start", "n", "bytes"]
    for batch in batches:
        out = []
        for key, text, runs in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["runs"].to_pylist()):
            raw = text.encode()
            for run in runs:
                start, n, route = run["start"], run["n"], run["anchor"]
                if run["crowd"] <= CROWDED:
                    out.append((route, key, start, n, raw[start : start + n + LENGTH - 1]))
                else:
                    parts = [raw[s : s + LENGTH] for s in range(start, start + n)]
                    ends = np.arange(n + 1, dtype=np.int64) * LENGTH
                    own = textbytes.word_hashes(np.frombuffer(b"".join(parts), np.uint8), ends[:-1], ends[1:]).view(np.int64)
                    out += [(int(h), key, start + i, 1, p) for i, (h, p) in enumerate(zip(own, parts))]
            if len(out) > 20_000:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))), STRETCHES)
                out = []
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))), STRETCHES)


STRETCHES = pa.schema([("route", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("bytes", pa.binary())])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of strings with an earlier equal, from stretches by route, id and start.

    A route that goes on in the next batch hands over only its strings not seen before.
    """
    carried: list[tuple[int, int, int, bytes]] = []  # route, id, start, string
    for batch in batches:
        for low in range(0, len(batch), 2000):
            part = batch.slice(low, 2000)
            n = np.r_[np.ones(len(carried), np.int64), part["n"].to_numpy().astype(np.int64)]
            raw = [c[3] for c in carried] + part["bytes"].to_pylist()
            begin = np.cumsum([0, *(len(b) for b in raw)])[:-1]
            row = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            ids = np.r_[[c[1] for c in carried], part["id"].to_numpy()].astype(np.int64)[row]
            at = np.r_[[c[2] for c in carried], part["start"].to_numpy()].astype(np.int64)[row] + within
            order = np.lexsort((at, ids))
            places = (begin[row] + within)[order]
            joined = b"".join(raw)
            first = equal_strings(np.frombuffer(joined + bytes(8), np.uint8), places)
            again = (first != np.arange(len(first))) & (row[order] >= len(carried))
            yield pa.RecordBatch.from_arrays([pa.array(ids[order][again]), pa.array(at[order][again]), pa.array(at[order][again] + LENGTH)],
                                             names=["id", "start", "end"])
            routes = np.r_[[c[0] for c in carried], part["route"].to_numpy()].astype(np.int64)
            new = np.flatnonzero((first == np.arange(len(first))) & (routes[row[order]] == routes[-1]))
            carried = [(int(routes[-1]), int(ids[order][i]), int(at[order][i]), joined[places[i] : places[i] + LENGTH]) for i in new]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, parts in zip(batch["text"].to_pylist(), batch["parts"]):
            raw, merged = (text or "").encode(), []
            if parts.is_valid:
                held = parts.values
                start, end = held.field("start").to_numpy(), held.field("end").to_numpy()
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                breaks = np.flatnonzero(start[1:] > end[:-1]) + 1
                merged = [{"start": a, "end": b} for a, b in zip(start[np.r_[0, breaks]].tolist(), end[np.r_[breaks - 1, len(end) - 1]].tolist())]
            edges = [0, *(x for m in merged for x in (m["start"], m["end"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len((t or "").encode()) for t in batch["text"].to_pylist()], pa.int64()), pa.array(kept, pa.binary()),
                                          pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["id", "n_bytes", "kept", "removed"])


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: key, n_bytes, kept (the bytes that stay) and removed (spans of bytes).

    A byte goes if a string of 100 bytes covers it that also starts earlier: in a document with a
    smaller key, or further up in the same one. Keys are unique whole numbers. Null and empty texts
    keep nothing and lose nothing; rows without a key, or with the key of another row, have no
    place in that order and stay as they are; an empty table gives an empty result.
    """
    texts = documents.select(quoted(key).cast("long").alias("id"), quoted(text).alias("text"))
    placed = texts.where("id is not null")
    repeated = stored(repeated_keys(texts, "id"))
    if not repeated.isEmpty():
        placed = placed.join(repeated, placed["id"] == repeated["key"], "left_anti")
    runs = placed.mapInArrow(_runs, "id long, start long, n int, anchor long, run long")
    # Most copies of a very common run are told apart in parts. Only the first of each part meets the
    # other runs of its anchor; the rest is known to repeat and goes anywhere.
    place = F.xxhash64("id", "start")
    part = Window.partitionBy("anchor", "run", F.pmod(place, F.lit(PARTS))).orderBy("id", "start")
    dealt = runs.withColumn("away", F.when(F.row_number().over(part) > 1, place)).repartition("anchor", "away")
    anchor, run = Window.partitionBy("anchor", "away"), Window.partitionBy("anchor", "away", "run")
    judged = dealt.withColumn("again", F.col("away").isNotNull() | (F.row_number().over(run.orderBy("id", "start")) > 1)).withColumn(
        "crowd", F.sum((~F.col("again")).cast("long")).over(anchor)).where("again or crowd > 1")
    judged = stored(judged.select("id", "start", "n", "anchor", "crowd", F.col("again").alias("repeated")))
    open_runs = judged.where("not repeated").groupBy("id").agg(F.collect_list(F.struct("start", "n", "anchor", "crowd")).alias("runs"))
    stretches = texts.where("text is not null").join(open_runs.hint("shuffle_hash"), "id").mapInArrow(
        _stretches, "route long, id long, start long, n int, bytes binary")
    edges = stored(stretches.repartition("route").sortWithinPartitions("route", "id", "start").mapInArrow(_repeats, "id long, start long, end long"))
    whole = judged.where("repeated").select("id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    parts = whole.union(edges).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("parts"))
    return (texts.join(parts.hint("shuffle_hash"), "id", "left").select("id", "text", "parts")
            .mapInArrow(_cut, "id long, n_bytes long, kept binary, removed array<struct<start:bigint,end:bigint>>").withColumnRenamed("id", key))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
