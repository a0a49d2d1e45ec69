"""Keyed loading into staging tables: insert or replace on a key, last write wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, winners: DataFrame, keys: Sequence[str], stamp_col: str | None = "loaded_at") -> DataFrame:
    """Replace every ``target`` row whose key is in ``winners`` by that key's single winner.

    ``winners`` must hold one row per key.  Keys compare NULL-safe, so a
    NULL region is a key like any other.  Rows with other keys stay exactly
    as they were, repeats included; keys absent from the batch never
    disappear; an empty batch changes nothing.  Winners get ``stamp_col``
    set to the run time.  Both sides are shuffled once on the key (a
    NULL-safe equi-join), so this scales with the table, not the driver.
    """
    k = winners.select(*[F.col(c).alias(f"__k_{c}") for c in keys])
    cond = None
    for c in keys:
        part = target[c].eqNullSafe(k[f"__k_{c}"])
        cond = part if cond is None else (cond & part)
    kept = target.join(k, cond, "left_anti")
    fresh = winners
    if stamp_col is not None:
        fresh = fresh.withColumn(stamp_col, F.current_timestamp())
    return kept.unionByName(fresh.select(*target.columns))
