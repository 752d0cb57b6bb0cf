"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

Documents with equal shingle sets are one class, and a class is joined once. Every tree starts
by dealing classes into nodes by one of their minwise tokens. Nodes too large to compare branch
again: on several tokens at once, along as many paths as keep a similar pair together about as
often as not branching would. Small nodes are compared exhaustively, first by their minwise tokens,
then, where those leave a chance, by their full sets. One tree misses some pairs; many independent
trees leave next to none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specnorm.llm import textbytes
from specnorm.llm.components import connected_components
from specnorm.llm.frames import quoted, stored

#: Minwise tokens of a document; every tree starts on another one.
TOKENS = 48
TREES = 12
#: Largest node that is compared exhaustively, and how often larger ones branch.
LEAF = 2048
LEVELS = 4
#: Bits of a shingle's hash; the other bits of a word number the texts of a slice.
HASH_BITS = np.uint64(48)

_FACTORS = np.random.default_rng(7).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles: their texts, ascending, and their hashes.

    Words are separated by ASCII white space, with A-Z lower-cased. A text with fewer than
    `length` words has its whole word sequence as its one shingle.
    """
    data = textbytes.LOWER[data]
    first, end, before = textbytes.words(data, offsets, textbytes.NOT_BLANK)
    hashes = textbytes.word_hashes(data, first, end)
    shingles, at = textbytes.runs_of(hashes, before, length)
    owner = np.searchsorted(before, at, "right") - 1
    count = np.diff(before)
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            whole, start = textbytes.runs_of(hashes, before, n)
            shingles = np.r_[shingles, whole[np.searchsorted(start, before[short])]]
            owner = np.r_[owner, short]
    keys = np.unique((owner.astype(np.uint64) << HASH_BITS) | (shingles >> (np.uint64(64) - HASH_BITS)))
    return (keys >> HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1))


def sketches(documents: DataFrame) -> DataFrame:
    """For documents of (id, text): n_shingles, set_id (equal for equal sets) and minwise tokens."""
    def sketch(batches):
        for rows, data, offsets in textbytes.slices(batches):
            owner, hashes = shingle_sets(data, offsets)
            sizes = np.bincount(owner, minlength=len(rows))
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            spread = textbytes.mix(hashes + np.uint64(1))
            set_id = np.zeros(len(rows), np.uint64)
            tokens = np.zeros((len(rows), TOKENS), np.int32)
            if len(filled):
                set_id[filled] = textbytes.mix(np.add.reduceat(spread, starts) + sizes[filled].astype(np.uint64))
                for t, factor in enumerate(_FACTORS):
                    tokens[filled, t] = (np.minimum.reduceat(textbytes.mix(spread * factor) if t % 8 == 0 else spread * factor, starts) >> np.uint64(16)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes), pa.array(set_id.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32), tokens.ravel())],
                names=["id", "n_shingles", "set_id", "tokens"])

    return documents.mapInArrow(sketch, "id long, n_shingles long, set_id long, tokens array<int>")


def small_nodes(classes: DataFrame, similarity: float) -> DataFrame:
    """Nodes of all trees as rows of (node, id), none with more than LEAF classes."""
    rows = classes.select("id", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).select(
        "id", F.xxhash64("tree", "token").alias("node"))
    leaves = []
    for level in range(LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        rows = stored(rows.join(sizes, "node"))
        leaves.append(rows.where(F.col("n") <= LEAF).select("node", "id"))
        rows = rows.where(F.col("n") > LEAF).join(classes.select("id", "tokens"), "id")
        if level == LEVELS or rows.isEmpty():
            break
        # Each further token about halves a node of loosely similar texts.
        depth = F.ceil(F.log2(F.col("n") / LEAF)).cast("int") + 1
        paths = F.ceil(F.pow(F.lit(1 / similarity), depth)).cast("int")
        branched = rows.select("id", "tokens", "node", depth.alias("depth"), F.explode(F.sequence(F.lit(1), paths)).alias("path"))
        chosen = F.transform(F.sequence(F.lit(1), "depth"), lambda k: F.element_at(
            F.col("tokens"), F.pmod(F.xxhash64("node", "path", k), F.lit(TOKENS)).cast("int") + 1))
        rows = branched.select("id", F.xxhash64("node", "path", chosen).alias("node"))
    # What many tokens can't part is compared block by block, each block with each.
    blocks = F.ceil(2 * F.col("n") / LEAF).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tiles = rows.withColumn("blocks", blocks).select("id", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    leaves.append(tiles.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id"))
    every = leaves[0]
    for more in leaves[1:]:
        every = every.union(more)
    return every


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each member of a small graph, the first member that its links lead to."""
    root = np.arange(len(linked))
    while True:
        nearer = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1))
        if (nearer == root).all():
            return root
        root = nearer[nearer]


def least_share(similarity: float) -> float:
    """Share of equal minwise tokens below which full sets aren't compared.

    It lies five standard errors under the similarity sought.
    """
    return similarity - 5 * (similarity * (1 - similarity) / TOKENS) ** 0.5


def likely_groups(similarity: float):
    """Members of a node that share enough minwise tokens with another, by groups of such."""
    least = least_share(similarity) * TOKENS

    def group(node: pa.Table) -> pa.Table:
        tokens = node["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        ids = node["id"].to_numpy()
        same = np.zeros((len(ids), len(ids)), np.int16)
        for column in tokens.T:
            same += column[:, None] == column[None, :]
        root = _smallest_reached(same >= least)
        kept = np.flatnonzero(np.bincount(root, minlength=len(ids))[root] > 1)
        label = textbytes.mix(node["node"].to_numpy()[kept].view(np.uint64) + ids[root[kept]].view(np.uint64) * textbytes.BASE)
        return pa.table({"node": label.view(np.int64), "id": ids[kept]})

    return group


def once_each(nodes: DataFrame) -> DataFrame:
    """One of all nodes with the same members; trees often find the same group."""
    groups = nodes.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")).where("n > 1")
    return nodes.join(groups.groupBy("n", "members").agg(F.min("node").alias("node")).select("node"), "node")


def compare_node(similarity: float):
    """Links of a node's documents whose full sets are similar, as a star for each component."""
    percent = round(100 * similarity)

    def compare(node: pa.Table) -> pa.Table:
        ids = node["id"].to_numpy()
        owners, hashes, base = [], [], 0
        for rows, data, offsets in textbytes.slices(node.select(["text"]).to_batches()):
            owner, found = shingle_sets(data, offsets)
            owners.append(owner + base)
            hashes.append(found)
            base += len(rows)
        owner, (_, shingle, times) = np.concatenate(owners), np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        sizes = np.bincount(owner, minlength=len(ids))
        shared = np.flatnonzero(times[shingle] > 1)
        order = shared[np.argsort(shingle[shared], kind="stable")]
        column = np.cumsum(np.r_[False, np.diff(shingle[order]) > 0]) if len(order) else order
        common = np.zeros((len(ids), len(ids)))
        width = max(1, (1 << 21) // len(ids))
        for low in range(0, int(column[-1]) + 1 if len(order) else 0, width):
            part = slice(*np.searchsorted(column, [low, low + width]))
            held = np.zeros((len(ids), width), np.float32)
            held[owner[order[part]], column[part] - low] = 1
            common += held @ held.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        root = _smallest_reached(linked)
        tied = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    return compare


def near_duplicate_components(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.85) -> DataFrame:
    """For every document: key, n_shingles, component_id and kept.

    Documents are linked if their sets of five-word shingles have at least this Jaccard
    similarity; component_id is the smallest key that links lead to, and kept marks its document.
    Null and empty texts have no shingles and no links. Keys are whole numbers and should be
    unique: rows that repeat a key each get a verdict, but can't be told apart in the result. Null
    keys have a component without an id. An empty table gives an empty result.
    """
    texts = documents.select(quoted(key).cast("long").alias("id"), quoted(text).alias("text"))
    sketched = stored(sketches(texts))
    classes = stored(sketched.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("tokens").alias("tokens")))
    nodes = stored(small_nodes(classes, similarity).distinct())
    tokens = once_each(nodes).join(classes.select("id", "tokens"), "id")
    likely = stored(tokens.groupBy("node").applyInArrow(likely_groups(similarity), "node long, id long"))
    wanted = once_each(likely).groupBy("id").agg(F.collect_list("node").alias("nodes"))
    placed = texts.join(wanted.hint("shuffle_hash"), "id").select(F.explode("nodes").alias("node"), "id", "text")
    links = stored(placed.groupBy("node").applyInArrow(compare_node(similarity), "a long, b long"))
    roots = connected_components(links).withColumnRenamed("node", "id")
    found = classes.select("set_id", "id").join(roots, "id", "left").select("set_id", F.coalesce("root", "id").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("id"))
    return (sketched.select("id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(quoted(key) == F.col("component_id"), F.lit(False))))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal documents, and the one of each that stays."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
