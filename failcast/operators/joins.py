"""Equi-joins with a size-checked broadcast side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a derived "small" side may have to be broadcast.  Small
# sides here are per-group statistics (regimes, models, sensors, segments),
# a few columns wide, so a million rows stays well under executor memory.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", *,
               rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small`` on equal ``on`` columns.

    When the caller knows a bound on ``small``'s rows (``rows``) and it is at
    most ``limit``, ``small`` is broadcast.  Otherwise no hint is given and
    adaptive query execution decides at run time from the measured size of the
    small side's shuffle output (``spark.sql.adaptive.autoBroadcastJoinThreshold``),
    falling back to a shuffle join when it is large.  Keyless joins are refused:
    they would pair every row with every row.
    """
    on = list(on)
    if not on:
        raise ValueError("join_small needs at least one key column")
    side = F.broadcast(small) if rows is not None and rows <= limit else small
    return big.join(side, on=on, how=how)
