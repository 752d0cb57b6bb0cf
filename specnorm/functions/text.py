"""Column expressions for text: stripping, word counts, title case, guard prefix.

All functions return ``Column`` objects built from Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .grammar import LETTER_RUNS, SEGMENT_WORD, WORD, WS, WS_CHARACTERS

GUARD_PREFIX = "rp_"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` set)."""
    return F.btrim(col, F.lit(WS_CHARACTERS))


def lower_strip(col: Column) -> Column:
    """Lower-case, then strip: how category and attribute labels compare."""
    return strip(F.lower(col))


def word_count(col: Column) -> Column:
    """Number of runs of non-blank characters; 0 for an empty string."""
    return F.regexp_count(col, F.lit(WORD))


def title_case(col: Column) -> Column:
    """Upper-case every letter that starts a run of letters, lower-case the rest.

    Letters are Unicode letters, so ``zinc-plated`` gives ``Zinc-Plated`` and
    ``o'ring`` gives ``O'Ring``; everything that is not a letter is kept.
    """
    runs = F.regexp_extract_all(col, F.lit(LETTER_RUNS), 0)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def title_case_list(col: Column) -> Column:
    """Split on commas, strip and title-case each segment, join with ``", "``.

    Empty segments are kept, so ``a,,b`` gives ``A, , B``.
    """
    segments = F.split(col, ",", -1)
    cased = F.transform(segments, lambda s: title_case(strip(s)))
    return F.when(col.isNotNull(), F.array_join(cased, ", "))


def has_long_segment(col: Column, words: int) -> Column:
    """Whether any comma-separated segment has at least so many words."""
    return col.rlike(f"{SEGMENT_WORD}(?:{WS}++{SEGMENT_WORD}){{{words - 1}}}")


def remove_guard(col: Column) -> Column:
    """Drop one leading ``rp_`` in any letter case; null stays null."""
    n = len(GUARD_PREFIX)
    return F.when(F.lower(F.substring(col, 1, n)) == GUARD_PREFIX, F.substring(col, n + 1, 1 << 30)).otherwise(col)


def add_guard(col: Column) -> Column:
    """Prepend ``rp_`` to non-null values; null stays null."""
    return F.concat(F.lit(GUARD_PREFIX), col)
