"""Regular expressions of the attribute grammar, written for Java's regex engine.

Every pattern here is a plain string handed to Spark's built-in regex functions
(``rlike``, ``regexp_replace``), so matching runs inside the JVM and inside
whole-stage code generation.

Notation used in the docstrings::

    QTY     := ["+" | "-"] WS* NUMBER [WS* UNIT]
    NUMBER  := digits WS+ digits "/" digits          mixed fraction
             | digits "/" digits                     simple fraction
             | [digits] ("," digits)* ["."] digits   decimal
    UNIT    := WORD1 [WS+ WORD2]
    WORD1   := one or more of: ASCII letter " ' . °
    WORD2   := the same without °

Digits are ASCII only.  White space is the set that Python's ``str.isspace``
accepts, so stripping and splitting agree with the usual spreadsheet tooling.
"""

from __future__ import annotations

import re

# White space as Python's str.isspace() defines it: Java's \s, the four
# information separators U+001C..U+001F, NEXT LINE U+0085 and every Unicode
# space, line and paragraph separator (category Z).
WS = r"[\s\x1C-\x1F\x85\p{Z}]"
NOT_WS = r"[^\s\x1C-\x1F\x85\p{Z}]"
# The same characters one by one, the most frequent first.
WS_CHARACTERS = (" \t\n\r\x0B\f\x1C\x1D\x1E\x1F\x85\xA0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
                 "\u2028\u2029\u202F\u205F\u3000")

# Characters allowed in the first and second word of a unit.
UNIT_WORD1 = "[A-Za-z\"°'.]+"
UNIT_WORD2 = "[A-Za-z\"'.]+"

# Capture groups of one QTY, in order.
QTY_GROUPS = ("sign", "number", "mixed_whole", "mixed_num", "mixed_den",
              "simple_num", "simple_den", "decimal", "unit")


def qty_pattern() -> str:
    """One QTY with nine capture groups, in the order of ``QTY_GROUPS``."""
    number = (
        f"((?:([0-9]+){WS}+([0-9]+)/([0-9]+)"
        f"|([0-9]+)/([0-9]+)"
        f"|([0-9]*(?:,[0-9]+)*\\.?[0-9]+)))"
    )
    unit = f"(?:{WS}*({UNIT_WORD1}(?:{WS}+{UNIT_WORD2})?))?"
    return f"([+-]?){WS}*{number}{unit}"


def quantity_value_pattern() -> str:
    """A whole value that is one QTY; one final line feed is tolerated."""
    return f"(?i)^{qty_pattern()}\\n?\\z"


def separator_pattern(separators: list[str]) -> str:
    """Literal separators, stripped, longest first, with optional blanks around."""
    cleaned = sorted({s.strip() for s in separators if s and s.strip()},
                     key=lambda s: (-len(s), s))
    if not cleaned:
        raise ValueError("at least one non-blank separator is required")
    alternatives = "|".join(re.escape(s) for s in cleaned)
    return f"{WS}*(?:{alternatives}){WS}*"


def imperial_thread_pattern() -> str:
    """``["#"] QTY WS* "-" WS* digits`` over a stripped value; 10 groups."""
    return f"(?i)^#?{qty_pattern()}{WS}*-{WS}*([0-9]+)\\z"


def metric_thread_pattern() -> str:
    """``"m" QTY WS* ("x"|"×") WS* pitch [WS* ("mm"|'"')]``; 13 groups.

    The pitch is the whole run of digits, dots and slashes.  It is captured whole and,
    if it is a number, as numerator and denominator or as a decimal.
    """
    pitch = "((?:([0-9]+)/([0-9]+)|([0-9]*\\.?[0-9]+)|[0-9./]+)(?![0-9./]))"
    return f"(?i)^m{qty_pattern()}{WS}*[x×]{WS}*{pitch}{WS}*(?:\"|mm)?{WS}*\\z"


def dimension_pattern(separators: list[str]) -> str:
    """Two or three QTY joined by a separator; 30 groups (third QTY optional)."""
    sep = separator_pattern(separators)
    q = qty_pattern()
    return f"(?i)^({q}){sep}({q})(?:{sep}({q}))?\\z"


def range_pattern(separators: list[str]) -> str:
    """``QTY separator QTY`` over a stripped value; 20 groups."""
    sep = separator_pattern(separators)
    q = qty_pattern()
    return f"(?i)^({q}){sep}({q})\\z"


# Gate of the text step (over the stripped value): no decimal digit of any
# script, or an ASCII letter first and a digit before the first line feed.
TEXT_GATE = r"^(?:\P{Nd}*+\z|[A-Za-z][^\n\p{Nd}]*+\p{Nd})"

# Any decimal digit outside ASCII.
FOREIGN_DIGIT = r"[\p{Nd}&&[^0-9]]"

# Words: runs of characters that are not white space.
WORD = f"{NOT_WS}+"

# A whole word of a comma-separated segment.  Possessive, and only from a word's first
# character, so that very long words are read once.
SEGMENT_WORD = r"(?<![^\s\x1C-\x1F\x85\p{Z},])[^\s\x1C-\x1F\x85\p{Z},]++"

# Runs of letters and runs of anything else, for title casing.  Blanks and other characters
# without case stay with the letters before them, which halves the number of runs.
LETTER_RUNS = r"\p{L}++(?:[\x00-@]++(?=\p{L}|\z))?|\P{L}++"

# Attribute names that mark thread sizes.
THREAD_NAME = "thread|screw size"

# Delimiter used to pack several capture groups into one string; none of the
# grammar's groups can contain it.
PACK = "\u0001"
