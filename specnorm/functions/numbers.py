"""Number evaluation, printing and fractions as staged column computations.

Rounding and printing follow the exact binary value of a double, the way
Python's ``round(x, 4)`` and ``fractions.Fraction`` do, but are written as
plain double and long arithmetic so they run in generated code:

* ``with_round4_text`` rounds half-to-even on the exact product ``x * 10000``,
  obtained error-free with Dekker's product (Veltkamp splitting), and prints
  the result in positional notation with trailing zeros removed.
* ``with_fraction_text`` scales the fractional part by 2**57 (exact for every
  value at and above 1/32; below that the answer is ``0/1`` anyway) and picks
  the nearest ``n/d`` with integer comparisons, the smaller ``d`` on a tie.

Both add columns through successive projections.  Each intermediate is
referenced several times, so Catalyst keeps the projections apart instead of
copying the intermediate into every use, and whole-stage code generation
still fuses them into one loop.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIXED_ZERO = "Division by zero in mixed fraction"
SIMPLE_ZERO = "Division by zero in simple fraction"
NO_NUMBER = "No recognizable numeric format"

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles
_TWO_63 = 9.223372036854775807e18
_TWO_57 = 1 << 57
_TWO_56 = 1 << 56

def new_method(df: DataFrame) -> DataFrame:
    """The same rows, with what follows compiled as a method of its own.

    The JVM leaves methods above 8,000 bytes of code uncompiled, and a run of projections
    becomes one method.  A generator ends it without copying rows, here one of a single element.
    """
    return df.select("*", F.explode(F.array(F.lit(0))).alias("_one")).drop("_one")


def staged(df: DataFrame, stages: Sequence[dict[str, str]]) -> DataFrame:
    """Add columns of SQL expressions stage by stage; a stage may use earlier ones."""
    for stage in stages:
        df = df.withColumns({name: F.expr(sql) for name, sql in stage.items()})
    return df


def nz(col: Column) -> Column:
    """Empty capture group as null."""
    return F.nullif(col, F.lit(""))


def _number(col: Column) -> Column:
    """A capture group as a double; null if it is empty.

    Generated code casts groups before it knows whether they are needed, and casting empty text
    raises an exception within the cast, which costs more than all else that is done with a number.
    """
    return nz(col).try_cast("double")


def number_kind(mixed_whole: Column, simple_num: Column, decimal: Column) -> Column:
    """``mixed``, ``simple`` or ``decimal`` by the capture group that matched."""
    return (F.when(nz(mixed_whole).isNotNull(), F.lit("mixed"))
            .when(nz(simple_num).isNotNull(), F.lit("simple"))
            .when(nz(decimal).isNotNull(), F.lit("decimal")))


def raw_magnitude(kind: Column, mw: Column, mn: Column, md: Column,
                  sn: Column, sd: Column, dec: Column) -> Column:
    """Unsigned magnitude before rounding; null on a zero denominator."""
    d = _number
    return (F.when((kind == "mixed") & (d(md) != 0), d(mw) + d(mn) / d(md))
            .when((kind == "simple") & (d(sd) != 0), d(sn) / d(sd))
            .when(kind == "decimal", F.replace(dec, F.lit(","), F.lit("")).try_cast("double")))


def number_error(kind: Column, md: Column, sd: Column) -> Column:
    """Reason a matched number cannot be evaluated, else null."""
    return (F.when((kind == "mixed") & (_number(md) == 0), F.lit(MIXED_ZERO))
            .when((kind == "simple") & (_number(sd) == 0), F.lit(SIMPLE_ZERO)))


_LIMB = 10**15  # decimal digits of huge numbers are kept in limbs of 15


def plain_digits(text: Column) -> Column:
    """Every digit of a number that ``integer_text`` left in exponent form; other text as it is.

    Such a double is m * 2**k.  m is cut into decimal limbs, lowest first, which are doubled k
    times; doubling carries at most one from a limb to the next, and only from its upper half.
    Lambdas end a stage of generated code, so this is applied where results are put together
    rather than in the number stages.
    """
    value = text.try_cast("double")
    k = F.floor(F.log2(value)).cast("int") - 53
    m = (value / F.pow(F.lit(2.0), k)).cast("long")
    low = F.concat(F.array(m % _LIMB, F.floor(m / _LIMB)), F.array_repeat(F.lit(0).cast("long"), 19))

    def doubled(limbs: Column) -> Column:
        return F.transform(limbs, lambda x, n: x * 2 % _LIMB + F.when((n > 0) & (F.get(limbs, n - 1) >= _LIMB // 2), 1).otherwise(0))

    limbs = F.aggregate(F.sequence(F.lit(1), k), low, lambda limbs, _: doubled(limbs))
    digits = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 15, "0")), "")
    return F.when(text.contains("E"), F.ltrim(digits, F.lit("0"))).otherwise(text)


def integer_text(i: str) -> str:
    """SQL for the decimal text of a non-negative integer-valued double.

    A double at or above 2**63 is m * 2**k with m below 2**55, multiplied out in
    DECIMAL(38, 0), exact below 1e38.  Larger values stay in exponent form for
    ``plain_digits``.
    """
    k = f"greatest(int(floor(log2({i}))) - 53, 0)"
    powers = " * ".join(f"cast(shiftleft(1L, {n}) AS decimal(19,0))" for n in (f"least({k}, 62)", f"{k} - least({k}, 62)"))
    big = f"cast(bigint({i} / pow(2D, {k})) AS decimal(18,0)) * {powers}"
    return (f"CASE WHEN {i} < {_TWO_63!r}D THEN string(bigint({i})) "
            f"WHEN {i} < 1E38D THEN string(cast({big} AS decimal(38,0))) ELSE string({i}) END")


def with_round4_text(df: DataFrame, x: str, out: str) -> DataFrame:
    """Add ``out``: ``x`` (non-negative double) rounded half-to-even to 4 decimals.

    Positional notation, no grouping, trailing zeros and a bare dot removed:
    1250.5, 40, 0.0312, 10000000.  The exact binary value decides ties, so
    0.12345 gives 0.1235 and 1/32 gives 0.0312.
    """
    w, fr, p, sp, hi, f, s, r, w2, r2, i = names = [f"__r4_{out}_{n}" for n in ("w", "fr", "p", "sp", "hi", "f", "s", "r", "w2", "r2", "i")]
    df = staged(df, [
        {w: f"{x} - pmod({x}, 1D)"},
        {fr: f"{x} - {w}"},
        {p: f"{fr} * 10000D", sp: f"{fr} * {_SPLITTER!r}D"},
        {hi: f"{sp} - ({sp} - {fr})", f: f"double(floor({p}))"},
        {s: f"(({p} - {f}) - 0.5D) + (({hi} * 10000D - {p}) + ({fr} - {hi}) * 10000D)"},
        {r: f"{f} + CASE WHEN {s} > 0 OR ({s} = 0 AND pmod({f}, 2D) = 1D) THEN 1D ELSE 0D END"},
        {w2: f"CASE WHEN {r} >= 10000D THEN {w} + 1D ELSE {w} END",
         r2: f"CASE WHEN {r} >= 10000D THEN 0 ELSE int({r}) END"},
        {i: f"CASE WHEN NOT isnan({x}) THEN {integer_text(w2)} END"},
        {out: f"CASE WHEN {r2} = 0 THEN {i} ELSE concat({i}, '.', regexp_replace(lpad(string({r2}), 4, '0'), '0+$', '')) END"},
    ])
    return df.drop(*names)


def _lcm_upto(n: int) -> int:
    out = 1
    for d in range(2, n + 1):
        out = out * d // math.gcd(out, d)
    return out


def with_fraction_text(df: DataFrame, x: str, out: str, max_denominator: int = 10) -> DataFrame:
    """Add ``out``: the nearest fraction n/d to ``x`` with 1 <= d <= max_denominator.

    Whole numbers print as the integer alone; everything else as ``n/d``,
    improper if need be (1.5 gives 3/2) and ``0/1`` for tiny values.

    For each denominator ``d`` the nearest numerator is ``n = round(F * d)``
    with error ``e = |F * d - n * 2**57|`` on the scaled fractional part ``F``.
    The best ``d`` minimises ``e / d``; scaling by the least common multiple
    ``L`` of 1..max_denominator makes that key the exact integer ``e * (L / d)``.
    One ``least`` over ``(key, d, n)`` structs then picks the best, the smaller
    ``d`` on a tie, in a single flat expression.
    """
    lcm = _lcm_upto(max_denominator)
    if max_denominator < 1 or lcm * _TWO_57 >= 10 ** 38:
        raise ValueError("max_denominator must be at least 1 and small enough for exact decimal keys")
    w, g, b = (f"__fr_{out}_{n}" for n in "wgb")

    def candidate(d: int) -> str:
        n = f"shiftright({g} * {d} + {_TWO_56}L, 57)"
        key = f"cast(abs({g} * {d} - {n} * {_TWO_57}L) AS decimal(18,0)) * cast({lcm // d} AS decimal(20,0))"
        return f"named_struct('k', {key}, 'd', {d}L, 'n', {n})"

    candidates = ", ".join(candidate(d) for d in range(1, max_denominator + 1))
    best = f"least({candidates})" if max_denominator > 1 else candidates
    df = staged(df, [
        {w: f"{x} - pmod({x}, 1D)"},
        {g: f"CASE WHEN {x} != {w} THEN bigint(({x} - {w}) * {float(_TWO_57)!r}D) END"},
        {b: f"CASE WHEN {g} IS NOT NULL THEN {best} END"},
    ])
    df = staged(new_method(df), [
        {out: f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL WHEN {x} = {w} THEN {integer_text(w)} "
              f"ELSE concat(string(bigint({w}) * {b}.d + {b}.n), '/', string({b}.d)) END"},
    ])
    return df.drop(w, g, b)
