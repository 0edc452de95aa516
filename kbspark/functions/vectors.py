"""Dense vector expressions over ``array<float>`` columns, computed in double."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbspark.functions.text import _col


def dot(a: Column | str, b: Column | str) -> Column:
    pairs = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(pairs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(a: Column | str) -> Column:
    squares = F.transform(_col(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def l2_normalize(a: Column | str, norm: Column | str | None = None) -> Column:
    """Unit vector in double; NULL for a zero vector, which has no direction.

    Pass ``norm`` as a column computed in an earlier projection (see :func:`with_unit_vector`):
    otherwise the norm expression sits inside the per-element lambda.
    """
    n = l2_norm(a) if norm is None else _col(norm)
    return F.when(n > 0, F.transform(_col(a), lambda x: x.cast("double") / n))


def with_unit_vector(df: DataFrame, vector_col: str, norm_col: str = "norm", unit_col: str = "unit") -> DataFrame:
    """Add ``norm`` and ``unit`` with the norm computed once per row, not once per element.

    The norm is its own projection and is referenced twice below, so the optimizer keeps it as a
    separate step instead of inlining it into the lambda.
    """
    with_norm = df.withColumn(norm_col, l2_norm(vector_col))
    return with_norm.withColumn(unit_col, l2_normalize(vector_col, norm_col))


def is_zero_vector(a: Column | str) -> Column:
    return ~F.exists(_col(a), lambda x: x != 0)
