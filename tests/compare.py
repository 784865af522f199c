"""Order-insensitive comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(value, places: int = 6):
    """Make a value comparable: round floats, map NaN to a marker, decimals to floats."""
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        r = round(value, places)
        return 0.0 if r == 0 else r
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    return value


def row_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows, places: int = 6):
    """Rows as a sorted list of normalised tuples."""
    out = [tuple(normalise(v, places) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual, expected, places: int = 6, context: str = ""):
    a, e = canonical(actual, places), canonical(expected, places)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{context}: first difference\n  got      {x}\n  expected {y}"
