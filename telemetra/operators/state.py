"""Keyed state tables: upsert a batch of rows by key as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemetra.streaming.store import VersionedStore


def upsert(store: VersionedStore, name: str, version: int, updates: DataFrame, keys) -> DataFrame:
    """Replace the rows of ``updates``' keys (inserting new keys) and commit
    the result as ``version``; returns the committed table.

    Untouched keys are carried over unchanged; the join is a shuffle on the
    key, with the smaller side broadcast when Spark measures it small.
    """
    keys = list(keys)
    old = store.latest_before(name, version, updates.schema)
    merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    store.commit(name, version, merged)
    return store.latest_before(name, version + 1, updates.schema)
