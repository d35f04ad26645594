"""Joining the photo fact table with the place dimension.

The place side is broadcast only after its size has been measured; a place
table beyond the limit is joined by shuffle instead, where adaptive execution
splits the partitions of hot place ids (one neighbourhood may hold a large
share of all photos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on the bytes of a dimension that is copied to every executor.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# Per-row allowance for the in-memory hash relation beyond the field bytes.
_ROW_OVERHEAD = 48


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of ``df``: field bytes plus a per-row allowance.

    One aggregation pass over the (small) side; strings count their UTF-8
    bytes, arrays their elements, fixed-width types their width.
    """
    parts = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.NumericType):
            parts.append(8 * F.coalesce(F.size(col), F.lit(0)))
        elif isinstance(f.dataType, T.ArrayType):
            parts.append(F.coalesce(F.octet_length(F.array_join(col, ",")), F.lit(0))
                         + 8 * F.coalesce(F.size(col), F.lit(0)))
        else:
            parts.append(F.lit(8))
    row = F.lit(_ROW_OVERHEAD)
    for p in parts:
        row = row + p
    total = df.agg(F.sum(row.cast("bigint")).alias("b")).collect()[0]["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """True when the measured size of ``df`` is within ``limit`` bytes."""
    return limit > 0 and estimated_bytes(df) <= limit


def join_dimension(fact: DataFrame, dim: DataFrame, on: str, how: str = "inner",
                   limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join ``fact`` with ``dim`` on key ``on``; broadcast ``dim`` when it fits.

    Only inner and left joins broadcast the right side; beyond the limit the
    plan is a shuffle join on the key with adaptive skew splitting.
    """
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti") and fits_broadcast(dim, limit):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
