"""Blocked operators give the same answer for any block size."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from telemetra.operators import blocks, oil, temperature
from telemetra.operators.state import upsert
from telemetra.sources import tables
from telemetra.streaming.store import VersionedStore
from tests import models
from tests.oracle import assert_same_rows, spark_frame


def test_previous_two_is_exact_across_tiny_blocks(spark, tiny_dir):
    seqs = oil.sequences(tables.oil_readings(spark, tiny_dir))
    whole = spark_frame(oil.previous_two(seqs, rows_per_block=10**9))
    for rows_per_block in (7, 50, 333):
        assert_same_rows(oil.previous_two(seqs, rows_per_block=rows_per_block), whole, rel=0)


def test_previous_readings_across_blocks_take_no_join(spark, tiny_dir):
    df = tables.oil_readings(spark, tiny_dir)
    for found in (oil.with_previous_two(df, rows_per_block=9), oil.previous_two(oil.sequences(df), rows_per_block=9)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan
        # each task keeps two readings of a block before the shuffle
        assert "WindowGroupLimit" in plan


def test_places_count_on_across_blocks(spark, tiny_dir):
    """A reading without an order value, made up for the test, comes first in its series."""
    df = tables.oil_readings(spark, tiny_dir)
    df = df.unionByName(df.limit(1).withColumn("seq", F.lit(None).cast("long")))
    seqs = oil.sequences(df)
    whole = spark_frame(oil.previous_two(seqs, rows_per_block=10**9, place="place"))
    assert_same_rows(oil.previous_two(seqs, rows_per_block=11, place="place"), whole, rel=0)


def test_oil_alerts_match_sequential_model(spark, tiny_dir):
    df = tables.oil_readings(spark, tiny_dir)
    seqs = oil.sequences(df).orderBy("seq").collect()
    expected = models.oil_matches([(r.seq, r.id, r.ts, r.metric, r.value) for r in seqs])
    got = oil.oil_alerts(df, rows_per_block=40)
    cols = ["match_seq", "metric", "occurrence", "seq", "id", "ts", "value", "baseline"]
    import pandas as pd

    assert_same_rows(got, pd.DataFrame(expected, columns=cols), rel=0)


def test_alerts_across_blocks_take_no_join(spark, tiny_dir):
    df = tables.oil_readings(spark, tiny_dir)
    for order in (("seq",), ("ts", "seq")):
        whole = spark_frame(oil.oil_alerts(df, order=order, rows_per_block=10**9))
        for rows_per_block in (2, 9, 200):
            assert_same_rows(oil.oil_alerts(df, order=order, rows_per_block=rows_per_block), whole, rel=0)
    plan = oil.oil_alerts(df, rows_per_block=9)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_a_later_state_replaces_an_earlier_one(spark, scratch_dir):
    store = VersionedStore(spark, scratch_dir)
    state = "id string, readings long"
    upsert(store, "state", 0, spark.createDataFrame([("a", 1), ("b", 1)], state), ["id"])
    got = upsert(store, "state", 1, spark.createDataFrame([("b", 2), ("c", 1)], state), ["id"])
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("b", 2), ("c", 1)]


def test_late_readings_match_brute_force(spark, tiny_dir):
    r = temperature.readings(tables.temp_readings(spark, tiny_dir))
    rows = sorted(r.select("seq", "id", "ts").collect(), key=lambda x: x.seq)
    expected, best, i = [], None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j].seq == rows[i].seq:
            j += 1
        for row in rows[i:j]:
            if best is not None and (best - row.ts).total_seconds() > 5:
                expected.append((row.seq, row.id, row.ts, best, math.floor((best - row.ts).total_seconds())))
        for row in rows[i:j]:
            best = row.ts if best is None or row.ts > best else best
        i = j
    import pandas as pd

    exp = pd.DataFrame(expected, columns=["seq", "id", "ts", "prior_max_ts", "lag_seconds"])
    for rows_per_block in (13, 500, 10**9):
        assert_same_rows(temperature.late_readings(r, rows_per_block=rows_per_block), exp, rel=0)


def test_temperature_alerts_match_sequential_model(spark, tiny_dir):
    r = temperature.readings(tables.temp_readings(spark, tiny_dir))
    expected = models.temperature_alerts([(x.seq, x.id, x.ts, x.dt, x.temp) for x in r.collect()])
    import pandas as pd

    exp = pd.DataFrame(expected, columns=temperature.ALERT_COLUMNS)
    assert_same_rows(temperature.temperature_alerts(r), exp, rel=0)


def test_wide_lag_equals_long_lag_for_any_block_size(spark, tiny_dir):
    df = tables.oil_readings(spark, tiny_dir)
    long = spark_frame(oil.previous_two(oil.sequences(df), rows_per_block=10**9))
    for rows_per_block in (5, 97, 10**9):
        assert_same_rows(oil.with_previous_two(df, rows_per_block=rows_per_block), long, rel=0)
    event = spark_frame(oil.previous_two(oil.sequences(df), order=("ts", "seq"), rows_per_block=10**9))
    assert_same_rows(oil.with_previous_two(df, order=("ts", "seq"), rows_per_block=11), event, rel=0)


@pytest.mark.parametrize("most_ranges", [256, 5])
def test_a_stray_value_leaves_blocks_about_equal(spark, monkeypatch, most_ranges):
    """Order values made up for the test: one from 1970, then a steady feed with a gap."""
    monkeypatch.setattr(blocks, "MOST_RANGES", most_ranges)
    moment = F.col("id") + F.when(F.col("id") < 5000, 1_700_000_000).otherwise(1_800_000_000)
    feed = spark.range(10_000).select(F.when(F.col("id") > 0, moment).otherwise(0).alias("seq"))
    spec = blocks.plan_blocks(feed, F.col("seq"), rows_per_block=500)
    sizes = feed.groupBy(spec.of(F.col("seq")).alias("block")).agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("block").collect()
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
    assert max(r.n for r in sizes) <= (600 if most_ranges == 256 else 2500)


def test_only_sensors_larger_than_a_block_are_cut(spark):
    rows = [(seq, f"small{seq % 40}") for seq in range(80)] + [(seq, "large") for seq in range(80, 160)]
    df = spark.createDataFrame([(seq, name, "acidity", 1.0) for seq, name in rows],
                               "seq long, id string, metric string, value double")
    spec = blocks.plan_blocks(df, F.col("seq"), rows_per_block=10)
    cut = oil._in_blocks(df, ["seq"], spec, 10)
    found = {r.id: r.n for r in cut.groupBy("id").agg(F.count_distinct("_blk").alias("n")).collect()}
    assert found.pop("large") > 5 and set(found.values()) == {1}
    assert {r.id for r in oil._carried(cut, ["seq"]).select("id").collect()} == {"large"}
