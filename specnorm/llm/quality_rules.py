"""Quality rules whose thresholds follow the data: quantile sketches per language and source.

A fixed cut-off that suits one source throws away another's normal texts. Here every document
is measured once; each language and source folds its measures into small mergeable sketches;
fences a few spreads beyond the middle half of the group become its thresholds; and a join
brings them back to the documents. Groups with few documents merge their sketches into their
language's, so that a handful of texts doesn't set its own norm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specnorm.llm import textbytes
from specnorm.llm.frames import for_arrow, quoted, stored

SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
NOT_NEWLINE = np.arange(256) != 10

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: What the thresholds apply to, and how far a text may always stray from the middle half of its
#: group. This only counts where that half is nearly alike, as with symbols that most texts lack.
RATES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbol_rate": ("n_symbols / n_words", 0.15),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.45),
    "repeat_rate": ("n_repeat_words / n_words", 0.45),
}


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measures; a null text counts as empty.

    n_words: runs without ASCII white space; word_chars: their code points; n_symbols:
    characters of #*$%&|<>; n_lines: lines with a word; n_dup_lines: those equal to an earlier
    one; n_repeat_words: words in three-word windows that occur at least twice.
    """
    source, kept = for_arrow(documents, text, MEASURES)
    schema = source.drop("text").schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbytes.slices(batches):
            def per_text(marks: np.ndarray) -> np.ndarray:
                total = np.r_[0, np.cumsum(marks)]
                return total[offsets[1:]] - total[offsets[:-1]]

            first, end, before = textbytes.words(data, offsets, textbytes.NOT_BLANK)
            hashes = textbytes.word_hashes(data, first, end)
            lines = textbytes.words(data, offsets, NOT_NEWLINE)
            worded = np.searchsorted(first, lines[1]) > np.searchsorted(first, lines[0])
            line_text = np.searchsorted(lines[2], np.flatnonzero(worded), "right") - 1
            line_hash = textbytes.word_hashes(data, lines[0][worded], lines[1][worded])
            distinct = np.unique(np.stack([line_text.astype(np.uint64), line_hash], 1), axis=0)[:, 0].astype(np.int64)
            n_lines = np.bincount(line_text, minlength=len(rows))

            windows, at = textbytes.runs_of(hashes, before, 3)
            window_text = np.searchsorted(before, at, "right") - 1
            _, which, times = np.unique(textbytes.mix(windows ^ (window_text.astype(np.uint64) * textbytes.BASE)),
                                        return_inverse=True, return_counts=True)
            again = at[times[which] > 1]
            repeated = np.zeros(len(hashes) + 1, np.int64)
            for k in range(3):
                repeated[again + k] = 1
            covered = np.r_[0, np.cumsum(repeated)]
            columns = (np.diff(before), per_text(textbytes.NOT_BLANK[data] & ((data & 0xC0) != 0x80)), per_text(SYMBOL[data]),
                       n_lines, n_lines - np.bincount(distinct, minlength=len(rows)), covered[before[1:]] - covered[before[:-1]])
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *(pa.array(c.astype(np.int64)) for c in columns)], names=schema.names)

    return source.mapInArrow(count, schema).toDF(*kept, *MEASURES)


def thresholds(measured: DataFrame, language: str = "lang", source: str = "source", least_documents: int = 100,
               fence: float = 6.0) -> DataFrame:
    """Lowest and highest normal rate for each language and source, from quantile sketches.

    A rate is normal within `fence` spreads of the middle half of its group. A source with
    fewer than `least_documents` texts in a language takes that language's merged sketches.
    """
    rates = {name: F.expr(f"try_divide({rate.replace(' / ', ', ')})") for name, (rate, _) in RATES.items()}
    groups = measured.groupBy(quoted(language).alias("language"), quoted(source).alias("source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items()))
    languages = groups.groupBy(F.col("language").alias("of")).agg(
        *(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in RATES))
    both = groups.join(languages, F.col("language").eqNullSafe(F.col("of")))
    limits = []
    for name, (_, least) in RATES.items():
        sketch = F.when(F.col("n") >= least_documents, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(fence * (high - low), F.lit(least))
        limits += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return both.select("language", "source", *limits)


def apply_rules(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                least_words: int = 50) -> DataFrame:
    """Replace the text of every document by its measures, base_failed and kept.

    base_failed: fewer than `least_words` words, or more than half of them in repeated
    three-word windows. kept: not base_failed, and every rate within its group's thresholds.
    Null languages and sources form groups of their own; null and empty texts fail; repeated
    rows each get their verdict; an empty table gives an empty result; columns already named like
    a result column are replaced.
    """
    def measured_column(name: str) -> Column:
        return F.col("d.`" + name.replace("`", "``") + "`")

    measured = stored(measure(documents.drop("base_failed", "kept"), text).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    limits = thresholds(measured.where(~F.col("base_failed")), language, source)
    rows = measured.alias("d").join(limits.alias("t"), measured_column(language).eqNullSafe(F.col("t.language"))
                                    & measured_column(source).eqNullSafe(F.col("t.source")), "left")
    normal = F.lit(True)
    for name, (rate, _) in RATES.items():
        value = F.try_divide(*(F.col(f"d.{part}") for part in rate.split(" / ")))
        normal &= F.coalesce(value.between(F.col(f"t.low_{name}"), F.col(f"t.high_{name}")), F.lit(True))
    return rows.select("d.*", (~F.col("d.base_failed") & normal).alias("verdict")).toDF(*measured.columns, "kept")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the rules of its language and source."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    return apply_rules(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept")
