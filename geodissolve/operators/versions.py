"""Pick the current version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str] = "holding_id", order: str | list[str] = "edited_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, column by column; NULL ranks lowest.

    Rows tied on (key, order) are copies, so any one of them serves. This is
    an aggregate (``max_by``), not a window: it combines map-side before the
    shuffle, so exact repeats and a key with very many versions collapse
    early instead of landing whole in one task.
    """
    cols = df.columns
    keys, orders = ([c] if isinstance(c, str) else c for c in (key, order))
    rank = F.struct(*[part for c in orders for part in (F.col(c).isNotNull(), F.col(c))])
    row = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, rank).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def current_holdings(holdings: DataFrame) -> DataFrame:
    """Current holdings: latest ``edited_at`` per ``holding_id``, repeats counted once."""
    return latest_versions(holdings, "holding_id", "edited_at")
