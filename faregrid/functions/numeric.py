"""Exact decimal arithmetic on columns.

Spark's ``cast(double as decimal)`` rounds the shortest decimal text of the
double, not its exact binary value, so at 13 places it disagrees with exact
rounding for a few percent of float-widened coordinates.  The functions here
decompose a double into ``mantissa * 2**exponent`` and round with integer
arithmetic, entirely in JVM-side expressions, so the result is the exact
binary value rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of non-negative integral decimals, as ``decimal(38,0)``.

    Spark's decimal division rounds its quotient to a limited scale, which can
    carry a value just below an integer up to it; subtracting the remainder
    first makes the division exact.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


_SPLITTER = 134217729.0  # 2**27 + 1, Dekker's split of a double into two 26-bit halves


def _split(v: Column) -> tuple[Column, Column]:
    t = v * F.lit(_SPLITTER)
    high = t - (t - v)
    return high, v - high


def _split_const(c: float) -> tuple[float, float]:
    t = c * _SPLITTER
    high = t - (t - c)
    return high, c - high


def exact_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Round a double to ``decimal(precision, scale)`` exactly, half away from zero.

    Column form of :func:`with_exact_decimals`, for use on a few values; on
    whole tables prefer :func:`with_exact_decimals`, which computes the
    shared intermediate terms once.
    """
    if precision > 18:
        raise ValueError("exact_decimal supports precision up to 18")
    x = F.col(col) if isinstance(col, str) else col
    dec = f"decimal({precision},{scale})"
    c = float(10**scale)
    c_high, c_low = _split_const(c)
    a = F.abs(F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x))
    whole = F.floor(a)
    frac = a - whole
    hi = frac * F.lit(c)
    f_high, f_low = _split(frac)
    lo = ((f_high * F.lit(c_high) - hi) + f_high * F.lit(c_low) + f_low * F.lit(c_high)) + f_low * F.lit(c_low)
    base = F.floor(hi)
    up = ((hi - base) - F.lit(0.5)) + lo >= F.lit(0.0)
    units = whole * F.lit(10**scale) + base + F.when(up, 1).otherwise(0)
    return _finish_units(x, a, units, precision, scale).cast(dec)


def _finish_units(x: Column, a: Column, units: Column, precision: int, scale: int) -> Column:
    dec = f"decimal({precision},{scale})"
    signed = F.when(x < 0, -units).otherwise(units)
    value = (signed.cast("decimal(18,0)") * F.lit(10 ** (-scale)).cast(f"decimal({scale + 1},{scale})")).cast(dec)
    limit = 10.0 ** (precision - scale)
    return F.when(
        a >= F.lit(limit),
        F.raise_error(F.concat(F.lit(f"value out of range for {dec}: "), x.cast("string"))).cast(dec),
    ).otherwise(value)


def with_exact_decimals(df: DataFrame, specs: list[tuple[str, str, int, int]]) -> DataFrame:
    """Add exactly rounded decimal columns: ``(source, target, precision, scale)`` each.

    NULL stays NULL and NaN becomes NULL.  A value whose magnitude reaches
    ``10**(precision - scale)`` (or an infinity) raises an error instead of
    producing a wrong number.

    With ``a = |x| = i + f`` (``i`` its integer part), ``a * 10**scale`` is
    ``i * 10**scale`` (exact in a long) plus ``f * 10**scale``, whose exact
    value Dekker's product gives as ``hi + lo``; the sign of
    ``(hi - floor(hi) - 0.5) + lo`` then decides the half without rounding
    error.  The terms are computed in successive projections: each is
    referenced several times, so Catalyst keeps the projections apart and
    whole-stage codegen computes every term once, in double and long
    arithmetic.
    """
    for _, _, precision, _ in specs:
        if precision > 18:
            raise ValueError("with_exact_decimals supports precision up to 18")

    def n(i: int, name: str) -> str:
        return f"__xd{i}_{name}"

    stages: list[dict[str, str]] = [{} for _ in range(8)]
    for i, (src, target, precision, scale) in enumerate(specs):
        src_q = f"`{src}`"
        c = float(10**scale)
        ch, cl = _split_const(c)
        dec = f"decimal({precision},{scale})"
        stages[0][n(i, "a")] = f"abs(CASE WHEN isnan({src_q}) THEN CAST(NULL AS DOUBLE) ELSE {src_q} END)"
        stages[1][n(i, "w")] = f"floor({n(i, 'a')})"
        stages[1][n(i, "f")] = f"{n(i, 'a')} - floor({n(i, 'a')})"
        stages[2][n(i, "t")] = f"{n(i, 'f')} * {_SPLITTER!r}D"
        stages[2][n(i, "hi")] = f"{n(i, 'f')} * {c!r}D"
        stages[3][n(i, "fh")] = f"{n(i, 't')} - ({n(i, 't')} - {n(i, 'f')})"
        stages[4][n(i, "fl")] = f"{n(i, 'f')} - {n(i, 'fh')}"
        fh, fl, hi = n(i, "fh"), n(i, "fl"), n(i, "hi")
        stages[5][n(i, "lo")] = f"(({fh} * {ch!r}D - {hi}) + {fh} * {cl!r}D + {fl} * {ch!r}D) + {fl} * {cl!r}D"
        stages[5][n(i, "base")] = f"floor({hi})"
        up = f"(({hi} - {n(i, 'base')}) - 0.5D) + {n(i, 'lo')} >= 0.0D"
        stages[6][n(i, "u")] = f"{n(i, 'w')} * {10**scale}L + {n(i, 'base')} + CASE WHEN {up} THEN 1L ELSE 0L END"
        signed = f"CASE WHEN {src_q} < 0 THEN -{n(i, 'u')} ELSE {n(i, 'u')} END"
        value = f"CAST(CAST({signed} AS DECIMAL(18,0)) * CAST(1E-{scale} AS DECIMAL({scale + 1},{scale})) AS {dec})"
        limit = f"{10.0 ** (precision - scale)!r}D"
        stages[7][target] = (
            f"CASE WHEN {n(i, 'a')} >= {limit} THEN CAST(raise_error(concat("
            f"'value out of range for {dec}: ', CAST({src_q} AS STRING))) AS {dec}) ELSE {value} END"
        )
    for stage in stages:
        df = df.withColumns({name: F.expr(sql) for name, sql in stage.items()})
    return df.drop(*[name for stage in stages[:-1] for name in stage])


def long_floor_div(a: Column, b: int) -> Column:
    """Exact ``floor(a / b)`` for a long ``a`` with ``|a| < 2**53`` and a positive constant ``b``."""
    a = a.cast("bigint")
    return ((a - F.pmod(a, F.lit(b).cast("bigint"))) / F.lit(b)).cast("bigint")


def unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` of a decimal column, as ``decimal(38,0)``."""
    return (col * F.lit(10**scale)).cast("decimal(38,0)")


def exact_mean(total: Column, count: Column, scale: int, places: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``places``, exactly.

    ``total`` is a decimal sum with ``scale`` places and ``count`` the number
    of non-NULL values it sums.  The division is done in integers, so no
    intermediate rounding can move a value across a half.  A zero count gives
    NULL.  The result is ``decimal(38, places)``.
    """
    u = unscaled(total, scale)
    step = F.lit(10 ** (scale - places)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    units = floor_div(F.lit(2) * F.abs(u) + n * step, F.lit(2) * n * step)
    signed = F.when(u < 0, -units).otherwise(units)
    out = (signed * F.lit(10 ** (-places)).cast(f"decimal({places + 1},{places})")).cast(f"decimal(38,{places})")
    return F.when(count > 0, out).otherwise(F.lit(None).cast(f"decimal(38,{places})"))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (``F.round`` is HALF_UP; ``bround`` is not)."""
    return F.round(col, places)
