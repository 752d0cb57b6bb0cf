"""Token counts of whole texts for a byte-level BPE vocabulary, by the whole-token shortcut.

Most pre-tokens of a text are vocabulary entries themselves. Before the job starts, every
vocabulary string is encoded alone; those that give exactly one token are proven whole. A
text is then cut into pre-tokens, each whole one counts as 1 without any merging, and only
the others go through the merge rules, once per distinct pre-token.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from specnorm.llm import textbytes
from specnorm.llm.frames import for_arrow

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Merged pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point in the split pattern of byte-level BPE.

    Unicode versions differ in what they assign, so the tokenizer's own splitter decides
    on letters and numbers that are new: one stays joined to a leading member of its class.
    """
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        classes[[ord(c) for c in regex.findall(pattern, "".join(map(chr, points)))]] = kind
    new = [c for c in points if classes[c] in (LETTER, NUMBER) and unicodedata.category(chr(c)) == "Cn"]
    splitter = ByteLevel(add_prefix_space=False)
    for c in new:
        if len(splitter.pre_tokenize_str(("a" if classes[c] == LETTER else "1") + chr(c))) > 1:
            classes[c] = OTHER
    return classes


@functools.cache
def byte_alphabet() -> np.ndarray:
    """The character that stands for each byte in the vocabulary: itself if printable, else 256 and up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    alphabet = np.arange(256, dtype=np.uint32)
    alphabet[hidden] = 256 + np.arange(len(hidden), dtype=np.uint32)
    return alphabet


def whole_tokens(tokenizer: Tokenizer) -> np.ndarray:
    """Sorted hashes of the vocabulary strings that encode alone as one token."""
    to_byte = {chr(c): b for b, c in enumerate(byte_alphabet())}
    model = tokenizer.model
    proven = [bytes(to_byte[c] for c in text) for text in tokenizer.get_vocab(with_added_tokens=False)
              if all(c in to_byte for c in text) and len(model.tokenize(text)) == 1]
    ends = np.cumsum([len(x) for x in proven])
    data = np.frombuffer(b"".join(proven), np.uint8)
    return np.sort(textbytes.word_hashes(data, np.r_[0, ends[:-1]], ends))


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every pre-token; they never cross texts.

    Letters, numbers and other marks form runs, each with one blank before it if there is
    one. A longer white-space run leaves its last character to what follows. An apostrophe
    with s, t, re, ve, m, ll or d is a piece of its own if no mark or blank stands before it.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    texts = np.searchsorted(at, offsets)
    head = np.zeros(n + 3, bool)
    head[texts] = True
    kind = character_classes()[points]
    space = kind == SPACE
    changed = np.r_[True, kind[1:] != kind[:-1]] | head[:n]
    begins = changed.copy()
    # The last character of a white-space run before something else: a blank joins what follows.
    run_ends = np.flatnonzero(space & np.r_[changed[1:], True] & ~head[1 : n + 1])
    begins[run_ends] = True
    blank = run_ends[points[run_ends] == 32]
    begins[blank + 1] = False
    # Contractions.
    quote = np.flatnonzero((points == 39) & begins & ~head[1 : n + 1])
    if len(quote):
        padded = np.r_[points, np.zeros(2, points.dtype)]
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & ~head[quote + 2]
        for which, length in ((short, 2), (long, 3)):
            begins[quote[which] + 1] = False
            after = quote[which] + length
            after = after[after < n]
            begins[after[~space[after]]] |= changed[after[~space[after]]] | (kind[after[~space[after]]] == LETTER)
    first = np.flatnonzero(begins)
    byte = np.r_[at, len(data)]
    return byte[first], byte[np.r_[first[1:], n]]


def count_tokens(documents: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than `limit` tokens) to every document, without its text.

    Counts equal those of the tokenizer library without begin, end or padding tokens. The
    strings of special tokens inside a text count as one token each, as the library does by
    default. Null and empty texts have no tokens; repeated rows are counted each; an empty
    table gives an empty result; columns already named like a result column are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    whole = whole_tokens(tokenizer)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    source, kept = for_arrow(documents, text, ("n_bytes", "n_tokens", "over_limit"))
    schema = source.drop("text").schema.add("n_bytes", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_str(definition).model
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        merged: dict[int, int] = {}
        for rows, data, offsets in textbytes.slices(batches):
            extra = np.zeros(len(rows), np.int64)
            owner = np.arange(len(rows))
            sizes = np.diff(offsets)
            if special and cut.search(raw := data.tobytes().decode("utf-8")):
                del raw
                parts = [cut.split(x or "") for x in rows.column(rows.num_columns - 1).to_pylist()]
                extra = np.array([len(x) - 1 for x in parts], np.int64)
                owner = np.repeat(owner, extra + 1)
                pieces = [p.encode() for x in parts for p in x]
                data = np.frombuffer(b"".join(pieces), np.uint8)
                offsets = np.r_[0, np.cumsum([len(p) for p in pieces])].astype(np.int64)
            first, end = pre_tokens(data, offsets)
            hashes = textbytes.word_hashes(data, first, end)
            distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
            found = np.minimum(np.searchsorted(whole, distinct), len(whole) - 1)
            counts = (whole[found] == distinct).astype(np.int64)
            rest = np.flatnonzero(counts == 0)
            if len(rest):
                letters = byte_alphabet()[data].tobytes().decode("utf-32-le")
                if len(merged) > REMEMBERED:
                    merged.clear()
                for k, h, a, b in zip(rest.tolist(), distinct[rest].tolist(), first[example[rest]].tolist(), end[example[rest]].tolist()):
                    n = merged.get(h)
                    if n is None:
                        n = merged[h] = len(model.tokenize(letters[a:b]))
                    counts[k] = n
            total = np.r_[0, np.cumsum(counts[which])]
            before = np.searchsorted(first, offsets)
            tokens = extra + np.bincount(owner, total[before[1:]] - total[before[:-1]], len(rows)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(sizes), pa.array(tokens)], names=schema.names)

    return source.mapInArrow(count, schema).toDF(*kept, "n_bytes", "n_tokens").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
