"""Key-based merges of a batch into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_keys(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The stored rows whose key is absent from the batch, plus every batch row.

    Every stored row of a key the batch carries is replaced by the batch's rows for
    it; new keys are inserted and untouched keys stay. Applying the same batch twice
    gives the same table.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = stored.join(batch_keys, keys, "left_anti").select(*stored.columns)
    return kept.unionByName(batch.select(*stored.columns))
