"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length. Each byte has a small learned vector; filters of
several widths slide over a window, the strongest response of each is kept, and a softmax over
these gives the window's languages. A text's language is the one its windows favour together,
each in proportion to its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specnorm.llm import textbytes
from specnorm.llm.frames import for_arrow, quoted

WINDOW = 128
#: Filter widths in bytes, and how many filters each has.
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_SIZE = 8
#: Texts of each language that a model is fitted on, and windows taken from each of them.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 3
#: Windows that pass through the network at once.
BATCH = 512

UNKNOWN = "und"

#: Windows overlap so that every run of the widest filter lies whole in one of them.
STEP = WINDOW - max(WIDTHS) + 1


class Network(NamedTuple):
    """Learned weights; `languages` names the outputs."""

    byte_vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    languages: tuple[str, ...] = ()


def windows_before(offsets: np.ndarray) -> np.ndarray:
    """How many windows come before each text; the last entry counts all."""
    return np.r_[0, np.cumsum(-(-np.diff(offsets) // STEP))]


def windows(data: np.ndarray, offsets: np.ndarray, before: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen windows, zeros after a text's end: their bytes, their texts and how many bytes are theirs."""
    owner = np.searchsorted(before, chosen, "right") - 1
    place = (chosen - before[owner]) * STEP
    left = np.diff(offsets)[owner] - place
    at = np.arange(WINDOW)
    inside = at < left[:, None]
    found = data[np.where(inside, (offsets[owner] + place)[:, None] + at, 0)] if len(owner) else np.zeros((0, WINDOW), np.uint8)
    return textbytes.LOWER[found] * inside, owner, np.minimum(left, STEP)


def _respond(net: Network, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of bytes as one row of numbers, and the response of every filter to it."""
    held = net.byte_vectors[cut]
    runs = np.lib.stride_tricks.as_strided(held, (len(cut), STEP, max(WIDTHS) * BYTE_SIZE), held.strides)
    rows = runs.reshape(-1, runs.shape[2])
    return rows, (rows @ net.filters).reshape(len(cut), STEP, -1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def probabilities(net: Network, cut: np.ndarray) -> np.ndarray:
    """Probability of every language for each window."""
    _, response = _respond(net, cut)
    return _softmax(np.maximum(response.max(axis=1) + net.filter_bias, 0) @ net.output + net.output_bias)


def train(cut: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], rounds: int = 6, rate: float = 0.01, seed: int = 3) -> Network:
    """Fit the network to labelled windows by gradient descent with adaptive steps.

    Only the position of a filter's strongest response passes its gradient on. Languages weigh
    the same, however many windows each has.
    """
    rng = np.random.default_rng(seed)
    size, filters = max(WIDTHS) * BYTE_SIZE, len(WIDTHS) * FILTERS
    used = (np.arange(size)[:, None] // BYTE_SIZE < np.repeat(WIDTHS, FILTERS)).astype(np.float32)
    parts = [rng.normal(0, 0.5, (256, BYTE_SIZE)), rng.normal(0, 0.3, (size, filters)) * used, np.zeros(filters),
             rng.normal(0, 0.3, (filters, len(languages))), np.zeros(len(languages))]
    parts = [p.astype(np.float32) for p in parts]
    parts[0][0] = 0  # the padding
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    share = 1 / np.maximum(np.bincount(labels, minlength=len(languages)), 1)
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(cut))
        for first in range(0, len(order), 128):
            batch = order[first : first + 128]
            net = Network(*parts)
            rows, response = _respond(net, cut[batch])
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + net.filter_bias
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.output + net.output_bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            weight = share[labels[batch]]
            error *= (weight / weight.sum())[:, None].astype(np.float32)
            back = (error @ net.output.T) * (pooled > 0)
            strongest = rows.reshape(len(batch), STEP, size)[np.arange(len(batch))[:, None], best]
            onto_bytes = (back[:, :, None] * net.filters.T).reshape(-1, BYTE_SIZE)
            at = cut[batch][np.arange(len(batch))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))].ravel()
            byte_gradient = np.stack([np.bincount(at, column, 256) for column in onto_bytes.T], axis=1)
            byte_gradient[0] = 0
            gradients = [byte_gradient, np.einsum("bf,bfk->kf", back, strongest) * used, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for p, m, s, g in zip(parts, mean, square, gradients, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(*parts, languages)


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> Network | None:
    """Fit a network to the texts of each value of `label`; None without labelled text.

    Learns from about TEXTS_PER_LANGUAGE texts of each language, drawn by hash, and at most
    WINDOWS_PER_TEXT windows spread over each text. Rows without label or text are left out.
    """
    known = labelled.where(quoted(label).isNotNull() & (F.length(quoted(text)) > 0)).select(
        quoted(text).alias("text"), quoted(label).cast("string").alias("label"), F.xxhash64(quoted(key), quoted(text)).alias("draw"))
    rates = known.groupBy("label").agg((TEXTS_PER_LANGUAGE / F.count("*")).alias("rate"))
    drawn = known.join(F.broadcast(rates), "label").where(F.pmod("draw", F.lit(1 << 30)) < F.col("rate") * (1 << 30))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbytes.slices(batches):
            before = windows_before(offsets)
            wanted = np.unique(np.linspace(before[:-1], before[1:] - 1, WINDOWS_PER_TEXT).astype(np.int64))
            found, owner, _ = windows(data, offsets, before, wanted)
            yield pa.RecordBatch.from_arrays(
                [rows.column("label").take(pa.array(owner)), pa.array([w.tobytes() for w in found], pa.binary())], names=["label", "bytes"])

    sample = drawn.select("label", "text").mapInArrow(cut, "label string, bytes binary").toArrow()
    if not len(sample):
        return None
    sample = sample.sort_by([("label", "ascending"), ("bytes", "ascending")])  # the same model whatever the order of tasks
    names, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    held = np.frombuffer(b"".join(sample["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(held, labels, tuple(names))


def identify(documents: DataFrame, net: Network | None, text: str = "text") -> DataFrame:
    """Replace the text by lang_pred and score, its language's share of the whole text.

    Every window of every text counts. A null text, one without a letter, and every text if there
    is no network, gets `und` and score 0. Repeated rows get equal results. Other columns stay,
    except that ones called lang_pred or score are replaced.
    """
    lettered = F.coalesce(quoted(text).rlike(r"\p{L}"), F.lit(False))
    if net is None:
        return documents.drop("lang_pred", "score", text).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    source, kept = for_arrow(documents.withColumn(text, F.when(lettered, quoted(text))), text, ("lang_pred", "score"))
    schema = source.drop("text").schema.add("lang_pred", "string").add("score", "double")
    names = np.array([*net.languages, UNKNOWN], object)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbytes.slices(batches):
            total = np.zeros((len(rows), len(net.languages)))
            before = windows_before(offsets)
            for first in range(0, before[-1], BATCH):
                found, owner, weight = windows(data, offsets, before, np.arange(first, min(first + BATCH, before[-1])))
                np.add.at(total, owner, probabilities(net, found) * weight[:, None])
            size = total.sum(axis=1)
            best = np.where(size > 0, total.argmax(axis=1), len(net.languages))
            score = np.where(size > 0, total.max(axis=1) / np.maximum(size, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], names=schema.names)

    return source.mapInArrow(add, schema).toDF(*kept, "lang_pred", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the model never saw its label."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = fit_languages(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), net)
