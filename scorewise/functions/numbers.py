"""Report number formatting as Spark column expressions.

Rounding here follows the exact binary value of a double, ties to even, like Python's
``round`` and ``'%.1f'``: ``format_number`` already does that, while ``bround`` rounds the
shortest decimal form and gets ties such as ``0.95`` (really ``0.9499999...``) wrong, so
integer rounding compares the exact double with precomputed bounds instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_63 = 9.2e18          # below this a double converts to a 64-bit integer exactly
_TWO_53 = 9007199254740992.0
_MOST_DIGITS = 310        # more than any double has
_NEAR_PLACES = 18         # up to here, rounding works on a decimal
_LAST_DIGITS = 37         # of a longer integer, rounding only changes these
SUFFIXES = ["K", "M", "B", "T", "P"]


def format_pattern(x: Column, pattern: str) -> Column:
    """``format_number`` with a DecimalFormat pattern such as ``'0.0'`` (no grouping)."""
    return F.call_function("format_number", x, F.lit(pattern))


def is_finite(x: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` for an expression that names a costly ``value`` several times."""
    return F.transform(F.array(value), use)[0]


def large_digits(x: Column) -> Column:
    """Every digit of a double of at least 2**63 in magnitude, without its sign.

    Such a double is a 64-bit integer times a power of two. The integer is written in limbs of nine
    digits, lowest first, which are multiplied by up to 2**20 at a time.
    """
    magnitude = F.abs(x)
    power = (F.floor(F.log2(magnitude)) - 54).cast("int")
    start = (magnitude / F.pow(F.lit(2.0), power)).cast("bigint")
    limb = F.lit(10 ** 9).cast("bigint")

    def quotient(a: Column) -> Column:
        return F.call_function("div", a, limb)

    def times(limbs: Column, factor: Column) -> Column:
        none = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("done"))
        return F.aggregate(limbs, none, lambda a, x: F.struct(
            quotient(x * factor + a["carry"]).alias("carry"),
            F.concat(a["done"], F.array((x * factor + a["carry"]) % limb)).alias("done")),
            lambda a: F.concat(a["done"], F.array(a["carry"])))

    steps = F.transform(F.sequence(F.lit(0), F.call_function("div", power - 1, F.lit(20)).cast("int")),
                        lambda i: F.pow(F.lit(2.0), F.least(F.lit(20), power - i * 20)).cast("bigint"))
    limbs = F.aggregate(steps, F.array(start % limb, quotient(start)), times)
    text = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    return F.regexp_replace(text, "^0+", "")


def truncated_text(x: Column) -> Column:
    """The integer part of ``x`` (toward zero) as plain digits, '-' in front when negative."""
    return F.when(F.abs(x) < F.lit(_TWO_63), x.cast("bigint").cast("string")).otherwise(
        F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), large_digits(x)))


def abbreviated(x: Column) -> Column:
    """Compact measure: under 1000 truncated to an integer, else one decimal and K/M/B/T/P.

    The value is divided by 1000.0 in double arithmetic until it is under 1000 or has been
    divided five times; the suffix is chosen before rounding, so 999999 gives ``1000.0K``.
    NULL, NaN and infinite values give NULL.
    """
    divided = [x]
    for _ in SUFFIXES:
        divided.append(divided[-1] / F.lit(1000.0))
    text = F.when(x < F.lit(1000.0), truncated_text(x))
    for i, suffix in enumerate(SUFFIXES, start=1):
        last = i == len(SUFFIXES)
        formatted = F.concat(format_pattern(divided[i], "0.0"), F.lit(suffix))
        text = text.otherwise(formatted) if last else text.when(divided[i] < F.lit(1000.0), formatted)
    return F.when(is_finite(x), text)


def _carry_thresholds(max_places: int) -> dict[int, float]:
    """For p = 1..max_places: the smallest double f with f >= 1 - 5 * 10**-(p + 1) exactly.

    A fraction f rounds (ties to even) up to 1.0 at p decimals exactly when it reaches
    1 - 0.5 * 10**-p; comparing the exact double with this precomputed bound avoids rounding
    the shortest decimal form, which gets ties such as 0.95 wrong.
    """
    bounds = {}
    for p in range(1, max_places + 1):
        exact = Fraction(1) - Fraction(5, 10 ** (p + 1))
        nearest = float(exact)
        bounds[p] = nearest if Fraction(nearest) >= exact else math.nextafter(nearest, math.inf)
    return bounds


def rounded_integer(x: Column, whole: Column, places: Column, max_places: int = 15) -> Column:
    """``int(round(abs(x), places))`` as decimal(38,0): exact rounding of the double, ties to even.

    ``whole`` is the integer part of ``abs(x)``, or as many of its last digits as can change.

    ``places`` may vary per row; negative places round to tens, hundreds and so on (down to
    -18), positive ones only matter when they carry into the integer part.
    """
    ax = F.abs(x)
    frac = F.when(ax < F.lit(_TWO_53), ax - ax.cast("bigint").cast("double")).otherwise(F.lit(0.0))
    pairs = []
    for p, bound in _carry_thresholds(max_places).items():
        pairs += [F.lit(p), F.lit(bound)]
    bound = F.try_element_at(F.create_map(*pairs), places)
    one = F.lit(1).cast("decimal(38,0)")
    positive = F.when(frac >= bound, whole + one).otherwise(whole)
    is_odd = F.pmod(whole, F.lit(2).cast("decimal(38,0)")) == one
    at_zero = F.when((frac > 0.5) | ((frac == 0.5) & is_odd), whole + one).otherwise(whole)
    step = F.pow(F.lit(10.0), (-places).cast("double")).cast("decimal(38,0)")
    rest = F.pmod(whole, step)
    base = whole - rest
    half = step / F.lit(2)
    above = (rest > half) | ((rest == half) & (frac > 0))
    tie = (rest == half) & (frac == 0)
    base_odd = F.pmod((base / step).cast("decimal(38,0)"), F.lit(2).cast("decimal(38,0)")) == one
    negative = F.when(above | (tie & base_odd), base + step).otherwise(base)
    magnitude = (F.when(places > 0, positive).when(places == 0, at_zero)
                 .when(places >= -18, negative))
    return magnitude.cast("decimal(38,0)")


def rounded_far(digits: Column, zeros: Column) -> Column:
    """Digits of an integer rounded to a multiple of ten to the power of ``zeros`` (above 0), ties to even."""
    zeros = F.least(zeros, F.lit(_MOST_DIGITS)).cast("int")
    head = F.when(F.length(digits) > zeros, F.substring(digits, F.lit(1), F.length(digits) - zeros)).otherwise("0")
    rest = F.when(F.length(digits) > zeros, F.right(digits, zeros)).otherwise(F.lpad(digits, zeros, F.lit("0")))
    half = F.rpad(F.lit("5"), zeros, F.lit("0"))
    nines = F.length(F.regexp_extract(head, "(9*)$", 1))
    stem = F.substring(head, F.lit(1), F.length(head) - nines)      # the digits before the last nines
    last = F.coalesce(F.right(stem, F.lit(1)).try_cast("int"), F.lit(0)) + 1
    raised = F.concat(F.substring(stem, F.lit(1), F.length(stem) - 1), last.cast("string"), F.repeat(F.lit("0"), nines))
    up = (rest > half) | ((rest == half) & (F.right(head, F.lit(1)).cast("int") % 2 == 1))
    rounded = F.when(up, raised).otherwise(head)
    return F.when(rounded == "0", rounded).otherwise(F.concat(rounded, F.repeat(F.lit("0"), zeros)))


def separated(x: Column, places: Column) -> Column:
    """Round to ``places`` decimals (exact, ties to even), truncate to an integer, group thousands.

    Digits are grouped by three with single spaces and '-' is written for a negative non-zero
    result; NULL, NaN and infinite values give NULL.
    """
    def rounded_digits(digits: Column) -> Column:
        last = F.right(digits, F.lit(_LAST_DIGITS)).cast("decimal(38,0)")
        rounded = computed_once(last, lambda whole: rounded_integer(x, whole, places)).cast("string")
        return F.when(F.length(digits) > _LAST_DIGITS, F.concat(
            F.substring(digits, F.lit(1), F.length(digits) - _LAST_DIGITS), F.lpad(rounded, _LAST_DIGITS, "0"))).otherwise(rounded)

    far = places < -_NEAR_PLACES
    whole = computed_once(truncated_text(F.abs(x)), lambda digits: F.when(
        far, rounded_far(digits, F.when(far, -places.cast("long")))).otherwise(rounded_digits(digits)))
    grouped = F.reverse(F.regexp_replace(F.reverse(whole), r"(\d{3})(?=\d)", "$1 "))
    signed = F.when((x < 0) & (whole != "0"), F.concat(F.lit("-"), grouped)).otherwise(grouped)
    return F.when(is_finite(x) & places.isNotNull(), signed)


def one_decimal(x: Column) -> Column:
    """Rate text: one decimal, no scaling and no '%'; '-0.0' kept; huge values in short exponent form.

    Magnitudes of 1e16 and more are written like ``1e+18`` or ``3.7e+20``, as Python prints
    floats. NULL, NaN and infinite values give NULL.
    """
    texts = [F.format_string(f"%.{digits}e", x) for digits in range(17)]
    scientific = F.coalesce(*[F.when(text.cast("double") == x, text) for text in texts])   # the shortest that is x
    text = F.when(F.abs(x) >= F.lit(1e16), scientific).otherwise(format_pattern(x, "0.0"))
    return F.when(is_finite(x), text)


def integer_text(x: Column) -> Column:
    """An integer measure as plain digits; NULL stays NULL."""
    return x.cast("string")
