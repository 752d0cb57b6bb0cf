"""Hard negatives for embeddings, found through rotated one-bit codes.

Vectors are rotated at random and stored as codes of one bit for each dimension, with the alignment
between vector and code. What a code leaves over is coded again, several times. Popcounts of a
row's codes against an anchor estimate their inner product. The alignments say how long the rest
is, so by Cauchy and Schwarz the true product lies in a known interval around the estimate. Only
rows whose interval can matter are scored in whole numbers; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specnorm.llm.frames import quoted, stored
from specnorm.llm.vectors import lists, matrix, on_grid

#: Codes of each row, each for what the ones before left over, and bits of an anchor's entries.
LEVELS = 5
PLANES = 7
#: Anchors that one pass over the rows serves, and rows that a task compares at once.
ANCHORS = 1 << 14
TILE_ROWS = 1 << 16


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(9).normal(size=(width, width)))[0]


def as_words(bits: np.ndarray) -> np.ndarray:
    """Bits of each row packed into 64-bit words."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of each row by level, their alignment with what they stand for, and the length left over."""
    left = x @ turn
    side = len(turn) ** -0.5
    codes, aligned = [], []
    for _ in range(LEVELS):
        up = left >= 0
        along = np.abs(left).sum(axis=1) * side
        left = left - np.where(up, side, -side) * along[:, None]
        codes.append(as_words(up))
        aligned.append(along)
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(left, axis=1)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add codes, aligned and rest to rows of (id, label, x)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x"))
                codes, aligned, rest = encode(x, rotation(x.shape[1]))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists(codes.reshape(len(x), -1).view(np.int64)), lists(aligned), pa.array(rest)],
                                                 names=[*batch.schema.names, "codes", "aligned", "rest"])

    return vectors.select("id", "label", "x").mapInArrow(
        add, "id long, label long, x array<long>, codes array<long>, aligned array<double>, rest double")


class Tile(NamedTuple):
    """Rows compared at once, ordered by label."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    #: By level and word.
    codes: np.ndarray
    aligned: np.ndarray
    rest: np.ndarray


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    def build(held: list[pa.RecordBatch]) -> Tile:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        order = np.argsort(rows.column("label").to_numpy(), kind="stable")
        x, aligned = matrix(rows.column("x"))[order], matrix(rows.column("aligned"))[order]
        codes = matrix(rows.column("codes"))[order].view(np.uint64).reshape(len(x), LEVELS, -1)
        return Tile(rows.column("id").to_numpy()[order], rows.column("label").to_numpy()[order], x.astype(float),
                    np.ascontiguousarray(codes.transpose(1, 2, 0)), np.ascontiguousarray(aligned.T), rows.column("rest").to_numpy()[order])

    held = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= TILE_ROWS:
            yield build(held)
            held = []
    if held:
        yield build(held)


def product_bounds(tile: Tile, rows: slice, anchor: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of the anchor with each of the rows."""
    turned = anchor @ turn
    floor, step = turned.min(), max(np.ptp(turned) / (2**PLANES - 1), 1e-9)
    units = np.rint((turned - floor) / step).astype(np.int64)
    rough = floor + step * units
    planes = as_words((units >> np.arange(PLANES)[:, None] & 1).astype(bool))
    side = len(turn) ** -0.5
    middle = np.zeros(rows.stop - rows.start)
    for level in range(LEVELS):
        ones, weighted = 0, 0
        for word, code in enumerate(tile.codes[level, :, rows]):
            ones = ones + np.bitwise_count(code).astype(np.int32)
            for bit in range(PLANES):
                weighted = weighted + (np.bitwise_count(code & planes[bit, word]).astype(np.int32) << bit)
        middle += tile.aligned[level, rows] * (side * (2 * (floor * ones + step * weighted) - rough.sum()))
    # The rest by Cauchy and Schwarz, the anchor's rounding, and that of the sums themselves.
    reach = np.linalg.norm(anchor) * tile.rest[rows] + side * np.abs(turned - rough).sum() * tile.aligned[:, rows].sum(axis=0)
    reach = reach * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
    return middle - reach, middle + reach


def survivors(low: np.ndarray, high: np.ndarray, usable: np.ndarray, least: float, most: float, k: int) -> np.ndarray:
    """Rows that may be among the k largest products from `least` to `most`."""
    sure = low[usable & (low >= least) & (high <= most)]
    if len(sure) >= k:
        least = max(least, np.partition(sure, len(sure) - k)[len(sure) - k])
    return np.flatnonzero(usable & (high >= least) & (low <= most))


class Request(NamedTuple):
    """The k best rows with a product from `least` to `most`, for the anchor at `anchor`."""

    anchor: int
    positive: int | None = None
    positive_score: int | None = None
    place: int = 0
    least: float = -np.inf
    most: float = np.inf


def best_in_tile(tile: Tile, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, requests: list[list[Request]], same: bool, k: int) -> Iterator[tuple]:
    """(request, row id, product) of the best rows of a tile with the anchor's label, or with another."""
    turn = rotation(x.shape[1])
    for anchor, wanted in enumerate(requests):
        alike = slice(*np.searchsorted(tile.labels, [labels[anchor], labels[anchor] + 1]))
        rows = alike if same else slice(0, len(tile.ids))
        if not wanted or rows.start == rows.stop:
            continue
        low, high = product_bounds(tile, rows, x[anchor], turn)
        usable = tile.ids[rows] != ids[anchor]
        if not same:
            usable[alike] = False
        for request in wanted:
            found = survivors(low, high, usable, request.least, request.most, k) + rows.start
            score = (tile.x[found] @ x[anchor]).astype(np.int64)
            fits = (score >= request.least) & (score <= request.most)
            found, score = found[fits], score[fits]
            for i in np.lexsort((tile.ids[found], -score))[:k]:
                yield request, tile.ids[found[i]], score[i]


def best_rows(coded: DataFrame, anchors: pa.Table, requests: list[list[Request]], same: bool, k: int) -> DataFrame:
    """The k best rows for every request, by falling product and rising id, as an array `best` of (lost, id).

    `lost` is the negative product. Each task sends at most k rows of each tile and request.
    """
    ids, labels, x = anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["x"].combine_chunks()).astype(float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            found = list(best_in_tile(tile, ids, labels, x, requests, same, k))
            columns = [[ids[r.anchor] for r, *_ in found], [r.place for r, *_ in found], [r.positive for r, *_ in found],
                       [r.positive_score for r, *_ in found], [-score for *_, score in found], [row for _, row, _ in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["anchor_id", "place", "positive_id", "positive_score", "lost", "id"]
    best = coded.mapInArrow(compare, ", ".join(f"{n} long" for n in names))
    return best.groupBy(*names[:4]).agg(F.slice(F.sort_array(F.collect_list(F.struct("lost", "id"))), 1, k).alias("best"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest positives, the hardest rows of other labels.

    Vectors are compared by the inner product of their entries on the integer grid. Positives are
    the anchor's first rows with its label; negatives are the first with another label whose
    product is from `least_percent` to 100 percent of the positive's. Ties go to the smaller key.

    Keys and labels are whole numbers. Rows lacking key, label or a whole vector take no part.
    Rows that repeat a key each count as a row, but never for an anchor of that key; of anchors
    that repeat one, the first by label and vector is taken. An empty table gives an empty result.
    Anchors pass through the driver in blocks of about ANCHORS; each block reads the stored codes
    of all rows twice.
    """
    known = rows.where(quoted(key).isNotNull() & quoted(label).isNotNull())
    marked = on_grid(known.withColumn(key, quoted(key).cast("long")), vector, quoted(key).alias("id"), quoted(label).cast("long").alias("label"), is_anchor.alias("is_anchor"))
    marked = stored(marked)
    coded = stored(with_codes(marked))
    chosen = stored(marked.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("first")).select("id", "first.*"))
    blocks = -(-chosen.count() // ANCHORS)
    mined = []
    for block in range(max(blocks, 1)):
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == block).toArrow()
        nearest = best_rows(coded, anchors, [[Request(i)] for i in range(len(anchors))], True, positives).select("anchor_id", "best").toArrow()
        place = {a: i for i, a in enumerate(anchors["id"].to_pylist())}
        requests = [[] for _ in place]
        for anchor, best in zip(nearest["anchor_id"].to_pylist(), nearest["best"].to_pylist(), strict=True):
            requests[place[anchor]] = [Request(place[anchor], p["id"], -p["lost"], n, -(least_percent * p["lost"] // 100), -p["lost"])
                                       for n, p in enumerate(best) if p["lost"] <= 0]
        found = best_rows(coded, anchors, requests, False, negatives)
        mined.append(stored(found) if blocks > 1 else found)
    every = mined[0]
    for more in mined[1:]:
        every = every.union(more)
    return every.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("at", "found")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("negative_id"), "positive_score",
        (-F.col("found.lost")).alias("negative_score"))
