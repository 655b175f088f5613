"""Equi-join where NULL keys match each other (a NULL month is its own group)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with ``<=>`` so NULL equals NULL; keeps one copy of each key.

    For a full join the key is the first non-NULL side.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        key_cols = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    else:
        key_cols = [left[k] for k in keys]
    rest = [left[c] for c in left.columns if c not in keys] + \
           [r[c] for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)
