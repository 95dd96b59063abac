"""Tolerance rules for comparing model results."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Tolerance:
    """When two numbers count as equal.

    Both magnitudes below 1, or no ``decimal_places``: relative test
    ``|a-b| <= rel_tol * max(|a|, |b|)``. Otherwise the values rounded half-even
    to ``decimal_places`` may differ by at most ``max_diff``.
    """

    rel_tol: float = 1e-4
    decimal_places: int | None = 2
    max_diff: float = 100.0


# The default used for batch validation, and the stricter setting used for
# one-off checks of a single pair.
DEFAULT_TOLERANCE = Tolerance(1e-4, 2, 100.0)
STRICT_TOLERANCE = Tolerance(1e-4, 0, 1.0)


def numbers_match(a: Column, b: Column, tol: Tolerance = DEFAULT_TOLERANCE) -> Column:
    """Two NULLs match, one NULL does not; NaN never matches."""
    a = a.cast("double")
    b = b.cast("double")
    relative = F.abs(a - b) <= F.lit(tol.rel_tol) * F.greatest(F.abs(a), F.abs(b))
    if tol.decimal_places is None:
        rounded = relative
    else:
        rounded = F.abs(F.bround(a, tol.decimal_places) - F.bround(b, tol.decimal_places)) <= F.lit(tol.max_diff)
    small = (F.abs(a) < 1) & (F.abs(b) < 1)
    return (
        F.when(a.isNull() & b.isNull(), F.lit(True))
        .when(a.isNull() | b.isNull(), F.lit(False))
        .when(F.isnan(a) | F.isnan(b), F.lit(False))
        .when(small, relative)
        .otherwise(rounded)
    )


def text_match(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def values_match(a: Column, b: Column, kind: T.DataType, tol: Tolerance = DEFAULT_TOLERANCE) -> Column:
    """Whether two values of any type match: numbers within the tolerance, all else if equal.

    Arrays match item by item in order, maps by their keys and values in any order, structs field by field. Two NULLs match, one doesn't.
    """
    if isinstance(kind, T.NumericType):
        return numbers_match(a, b, tol)
    if isinstance(kind, T.ArrayType):
        same = (F.size(a) == F.size(b)) & F.forall(F.zip_with(a, b, lambda x, y: values_match(x, y, kind.elementType, tol)), lambda x: x)
    elif isinstance(kind, T.MapType):
        by_key = F.map_zip_with(a, b, lambda _, x, y: values_match(x, y, kind.valueType, tol))
        same = (F.sort_array(F.map_keys(a)) == F.sort_array(F.map_keys(b))) & F.forall(F.map_values(by_key), lambda x: x)
    elif isinstance(kind, T.StructType):
        same = reduce(lambda x, y: x & y, (values_match(a[f.name], b[f.name], f.dataType, tol) for f in kind.fields), F.lit(True))
    else:
        return a.eqNullSafe(b)
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(same)
