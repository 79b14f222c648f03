"""Oil-quality operators: per-metric sequences, the two previous readings,
sustained-rise matches and their expansion into first/second alert rows.

A match at the n-th reading of a sensor's metric (n >= 3) is
``v[n] > v[n-2] * 1.1 and v[n-1] > v[n-2] * 1.1``, strict and in doubles;
both later readings are compared with the oldest, the third need not exceed
the second, and matches overlap.

Plan shape. All three metrics are unpivoted first, so one exchange and one
sort serve them together. The two-back lag runs per ``(id, metric, block)``,
where blocks are contiguous ranges of the order value: a sensor that delivers
a large share of all readings is spread over many tasks, and a small
per-block table supplies the last two readings before each block. The result
is exact for any block size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.blocks import DEFAULT_ROWS_PER_BLOCK, BlockSpec, order_value, plan_blocks
from telemetra.operators.reports import sweep_rows

METRICS = ("acidity", "denseness", "moisture")
RATIO = 1.1

ALERT_COLUMNS = ["match_seq", "metric", "occurrence", "seq", "id", "ts", "value", "baseline"]


def _check_metrics(metrics) -> tuple:
    metrics = tuple(metrics)
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown oil metric(s) {unknown}; expected some of {METRICS}")
    return metrics


def metric_readings(df: DataFrame, metrics=METRICS, tie: str = "seq") -> DataFrame:
    """One row per reading and metric: ``tie, id, ts, metric, value``.

    Null values stay null and NaN stays NaN; repeated rows stay repeated.
    """
    metrics = _check_metrics(metrics)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(tie, "id", "ts", F.inline(pairs))


def sequences(df: DataFrame, metrics=METRICS, tie: str = "seq") -> DataFrame:
    """Per-metric readings that carry a value (NaN kept, null dropped)."""
    return metric_readings(df, metrics, tie).where(F.col("value").isNotNull())


def previous_two(seq_df: DataFrame, order=("seq",), tie: str = "seq",
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                 blocks: BlockSpec | None = None, place: str | None = None) -> DataFrame:
    """Add, per ``(id, metric)`` in ``order``: ``prev_value``, ``prev_<tie>``,
    ``prev_ts`` of the reading before and ``prev2_value`` of the one before that.

    A column named by ``place`` gets the reading's position among them, from 1.

    ``order`` must start with an integer, a time or a struct that starts with one; copies of one row
    are interchangeable, so ties between them need no breaking.
    """
    order = list(order)
    spec = blocks or plan_blocks(seq_df, order_value(seq_df, order[0]), rows_per_block=rows_per_block)
    keys = ["id", "metric"]
    carry = F.struct(F.col(tie).alias("s"), F.col("ts").alias("t"), F.col("value").alias("v"))
    if spec.blocks == 1:
        # The whole input is within one block's size, so no key can be too
        # large for a task: a plain window gives the same answer.
        w = Window.partitionBy(*keys).orderBy(*order)
        prev = F.lag(carry, 1).over(w)
        return seq_df.select(
            *seq_df.columns, prev.getField("v").alias("prev_value"),
            prev.getField("s").alias(f"prev_{tie}"), prev.getField("t").alias("prev_ts"),
            F.lag("value", 2).over(w).alias("prev2_value"),
            *([F.row_number().over(w).cast("long").alias(place)] if place else []))
    rows = _in_blocks(seq_df, order, spec, rows_per_block)
    rows = _dealt(rows.unionByName(_carried(rows, order, numbered=place is not None), allowMissingColumns=True),
                  spec, rows_per_block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    prev = F.lag(carry, 1).over(w)
    # a block starts with what was carried into it, so its first row's place numbers all others
    number = F.row_number().over(w) + F.coalesce(F.first("_place").over(w) - 1, F.lit(0)) if place else None
    return rows.select(
        *seq_df.columns, "_copy", prev.getField("v").alias("prev_value"),
        prev.getField("s").alias(f"prev_{tie}"), prev.getField("t").alias("prev_ts"),
        F.lag("value", 2).over(w).alias("prev2_value"),
        *([number.cast("long").alias(place)] if place else [])).where("_copy IS NULL").drop("_copy")


#: Rows that a task should sort, and the block of all rows of a sensor that isn't cut.
ROWS_PER_TASK, WHOLE = 250_000, -2


def _in_blocks(df: DataFrame, order, spec: BlockSpec, rows_per_block: int) -> DataFrame:
    """``df`` with the number of each row's block; rows without an order value come first, as in a sort.

    Only sensors with more rows than a block are cut. If all were, each
    would carry entries into each block, and these would outnumber its readings.
    """
    sizes = df.groupBy("id").agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_block)
    names = [row["id"] for row in sizes.collect()]  # at most one for each block's worth of rows
    large = F.coalesce(F.col("id").isin([name for name in names if name is not None]), F.lit(None in names))
    block = F.coalesce(spec.of(order_value(df, order[0])), F.lit(-1))
    return df.withColumn("_blk", F.when(large, block).otherwise(WHOLE))


def _dealt(rows: DataFrame, spec: BlockSpec, rows_per_block: int) -> DataFrame:
    """Rows of a sensor's block together, in as many partitions as keep each small at any size of the input."""
    return rows.repartition(math.ceil(spec.blocks * rows_per_block / ROWS_PER_TASK), "id", "_blk")


def _carried(entries: DataFrame, order, numbered: bool = False) -> DataFrame:
    """For each block of a sensor's metric, copies of the last two entries before it, marked by ``_copy``.

    Each task keeps two entries of a block before anything is shuffled. If
    ``numbered``, ``_place`` is an entry's position in its whole series, from 1.
    """
    keys, entries = ["id", "metric"], entries.where(F.col("_blk") != WHOLE)
    latest = Window.partitionBy(*keys, "_blk").orderBy(*(F.desc(c) for c in order))
    last = entries.withColumn("_back", F.row_number().over(latest)).where("_back <= 2")
    if numbered:
        sizes = entries.groupBy(*keys, "_blk").agg(F.count("*").alias("_n"))
        upto = sizes.select(*keys, "_blk", F.sum("_n").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_upto"))
        last = last.join(upto, [*keys, "_blk"]).withColumn("_place", F.col("_upto") - F.col("_back") + 1).drop("_upto")
    series = Window.partitionBy(*keys).orderBy("_blk", F.desc("_back"))
    # an entry is among the last two before a block if at most one other stands between them
    following = F.array_distinct(F.array(F.lead("_blk", 1).over(series), F.lead("_blk", 2).over(series)))
    copies = last.withColumn("_to", following).withColumn("_to", F.explode(F.filter("_to", lambda b: b > F.col("_blk"))))
    return copies.withColumn("_blk", F.col("_to")).withColumn("_copy", F.lit(True)).drop("_to", "_back")


def _lag_ignoring_nulls(column: str, offset: int) -> Column:
    return F.expr(f"lag(`{column}`, {offset}) IGNORE NULLS")


def _base_columns(order, tie: str) -> list[str]:
    return [tie, "id", "ts"] + [c for c in order if c not in (tie, "id", "ts")]


def _with_entries(df: DataFrame, metrics, order, tie: str, others=()) -> tuple[list[str], DataFrame]:
    """Readings with a struct ``_e_m`` (tie value, ts and value) for each metric ``m`` that they carry."""
    base = _base_columns(order, tie)
    rows = df.select(*base, *others, *[F.col(m).cast("double").alias(m) for m in metrics])
    return base, rows.select("*", *[
        F.when(F.col(m).isNotNull(), F.struct(F.col(tie).alias("s"), F.col("ts").alias("t"),
                                               F.col(m).alias("v"))).alias(f"_e_{m}")
        for m in metrics])


def _within_blocks(rows: DataFrame, metrics, order, spec: BlockSpec) -> DataFrame:
    """Lags of each metric within a sensor's block, with the place and number of its entries there."""
    rows = rows.withColumn("_blk", spec.of(order_value(rows, order[0])))
    w = Window.partitionBy("id", "_blk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("id", "_blk")
    cols = [F.row_number().over(w).alias("_pos")]
    for m in metrics:
        cols += [_lag_ignoring_nulls(f"_e_{m}", 1).over(w).alias(f"_p1_{m}"),
                 _lag_ignoring_nulls(m, 2).over(w).alias(f"_p2_{m}"),
                 F.count(m).over(upto).alias(f"_rc_{m}"),
                 F.count(m).over(whole).alias(f"_cnt_{m}")]
    return rows.select("*", *cols)


def previous_two_wide(df: DataFrame, metrics=METRICS, order=("seq",), tie: str = "seq",
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      blocks: BlockSpec | None = None) -> DataFrame:
    """The two-back lag of every metric on the wide reading row.

    Adds, per metric ``m``, ``_prev_m`` (struct ``s, t, v``: tie value, ts
    and value of the sensor's previous reading that has ``m``) and
    ``_prev2_m`` (the value two back). ``lag ... IGNORE NULLS`` counts only
    readings carrying the metric, so each reading is shuffled and sorted
    once for all metrics. Blocks work as in ``previous_two``, per metric.
    """
    metrics = _check_metrics(metrics)
    order = list(order)
    spec = blocks or plan_blocks(df, order_value(df, order[0]), rows_per_block=rows_per_block,
                                 fanout=len(metrics))
    partition = ["id"]
    if spec.blocks > 1:
        base = _base_columns(order, tie)
        rows = _in_blocks(df.select(*base, *(F.col(m).cast("double").alias(m) for m in metrics)), order, spec,
                          rows_per_block)
        pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics))
        carried = _carried(rows.select(*base, "_blk", F.inline(pairs)).where("value IS NOT NULL"), order)
        df = _dealt(rows.unionByName(carried.select(*base, "_blk", "_copy", *(
            F.when(F.col("metric") == m, F.col("value")).alias(m) for m in metrics)), allowMissingColumns=True),
            spec, rows_per_block)
        partition.append("_blk")
    base, rows = _with_entries(df, metrics, order, tie, [c for c in ("_blk", "_copy") if c in df.columns])
    w = Window.partitionBy(*partition).orderBy(*order)
    lags = []
    for m in metrics:
        lags += [_lag_ignoring_nulls(f"_e_{m}", 1).over(w).alias(f"_prev_{m}"),
                 _lag_ignoring_nulls(m, 2).over(w).alias(f"_prev2_{m}")]
    found = rows.select("*", *lags)
    if spec.blocks > 1:
        found = found.where("_copy IS NULL")
    return found.select(*base, *metrics, *(f"{kind}_{m}" for m in metrics for kind in ("_prev", "_prev2")))


def entries(wide: DataFrame, metrics=METRICS, tie: str = "seq") -> DataFrame:
    """Long form of ``previous_two_wide``: one row per reading and metric it
    carries, with ``prev_value``, ``prev_<tie>``, ``prev_ts``, ``prev2_value``."""
    metrics = _check_metrics(metrics)
    arr = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                 F.col(f"_prev_{m}").getField("v").alias("prev_value"),
                 F.col(f"_prev_{m}").getField("s").alias(f"prev_{tie}"),
                 F.col(f"_prev_{m}").getField("t").alias("prev_ts"),
                 F.col(f"_prev2_{m}").alias("prev2_value"))
        for m in metrics])
    return (wide.select(tie, "id", "ts", F.inline(arr)).where(F.col("value").isNotNull())
            .select(tie, "id", "ts", "metric", "value", "prev_value", f"prev_{tie}", "prev_ts", "prev2_value"))


def with_previous_two(df: DataFrame, metrics=METRICS, order=("seq",), tie: str = "seq",
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      blocks: BlockSpec | None = None) -> DataFrame:
    """Per-metric entries of ``df`` with their two previous readings."""
    wide = previous_two_wide(df, metrics, order, tie, rows_per_block, blocks)
    return entries(wide, metrics, tie)


def is_sustained_rise(value="value", prev="prev_value", base="prev2_value", ratio: float = RATIO) -> Column:
    """Both later readings exceed the oldest by more than ``ratio``; any NaN fails."""
    v, p, b = F.col(value), F.col(prev), F.col(base)
    r = F.lit(ratio).cast("double")
    present = v.isNotNull() & p.isNotNull() & b.isNotNull()
    finite = ~F.isnan(v) & ~F.isnan(p) & ~F.isnan(b)
    return present & finite & (v > b * r) & (p > b * r)


def sustained_rises(prev_df: DataFrame, ratio: float = RATIO, tie: str = "seq") -> DataFrame:
    """Readings n where n and n-1 both exceed n-2 by more than ``ratio``."""
    return prev_df.where(is_sustained_rise(ratio=ratio)).select(
        "id", "metric", tie, "ts", "value", f"prev_{tie}", "prev_ts", "prev_value",
        F.col("prev2_value").alias("baseline"))


def expand_pairs(matches: DataFrame, tie: str = "seq") -> DataFrame:
    """Each match becomes two rows: occurrence 1 is reading n-1 and
    occurrence 2 is reading n, each with its own tie value, ts and value."""
    pair = F.array(
        F.struct(F.lit(1).alias("occurrence"), F.col(f"prev_{tie}").alias("_s"),
                 F.col("prev_ts").alias("_t"), F.col("prev_value").alias("_v")),
        F.struct(F.lit(2).alias("occurrence"), F.col(tie).alias("_s"),
                 F.col("ts").alias("_t"), F.col("value").alias("_v")),
    )
    return matches.select(
        F.col(tie).alias(f"match_{tie}"), "metric", "id", "baseline", F.inline(pair)
    ).select(
        f"match_{tie}", "metric", "occurrence", F.col("_s").alias(tie), "id",
        F.col("_t").alias("ts"), F.col("_v").alias("value"), "baseline")


def rising_readings(df: DataFrame, metrics=METRICS, ratio: float = RATIO, order=("seq",), tie: str = "seq",
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocks: BlockSpec | None = None) -> DataFrame:
    """The sustained rises of ``df``, in one pass over its readings.

    A block decides all readings but its first two of each metric. Only rises
    and the entries at either end of a block go on, and over those few a block's
    first two find the last two before them.
    """
    metrics, order = _check_metrics(metrics), list(order)
    spec = blocks or plan_blocks(df, order_value(df, order[0]), rows_per_block=rows_per_block, fanout=len(metrics))
    if spec.blocks == 1:
        return sustained_rises(with_previous_two(df, metrics, order, tie, blocks=spec), ratio, tie)
    _, rows = _with_entries(df, metrics, order, tie)
    found = _within_blocks(rows, metrics, order, spec).select("id", "_blk", F.inline(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(f"_e_{m}").alias("own"), F.col(f"_p1_{m}").alias("prev"),
                 F.col(f"_p2_{m}").alias("prev2_value"), F.col(f"_rc_{m}").alias("place"),
                 F.col(f"_cnt_{m}").alias("of")) for m in metrics)))).where("own IS NOT NULL")
    found = found.withColumns({"value": F.col("own.v"), "prev_value": F.col("prev.v")})
    few = found.where((F.col("place") <= 2) | (F.col("place") >= F.col("of") - 1) | is_sustained_rise(ratio=ratio))
    w = Window.partitionBy("id", "metric").orderBy("_blk", "place")
    across = few.select(
        "id", "metric", "own", F.when(F.col("place") == 1, F.lag("own").over(w)).otherwise(F.col("prev")).alias("prev"),
        F.when(F.col("place") <= 2, F.lag("value", 2).over(w)).otherwise(F.col("prev2_value")).alias("prev2_value"))
    return sustained_rises(across.select(
        "id", "metric", F.col("own.s").alias(tie), F.col("own.t").alias("ts"), F.col("own.v").alias("value"),
        F.col("prev.s").alias(f"prev_{tie}"), F.col("prev.t").alias("prev_ts"), F.col("prev.v").alias("prev_value"),
        "prev2_value"), ratio, tie)


def oil_alerts(df: DataFrame, metrics=METRICS, ratio: float = RATIO, order=("seq",),
               tie: str = "seq", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               blocks: BlockSpec | None = None) -> DataFrame:
    """Alert rows (two per match) for the chosen metrics, from one scan and
    one exchange for all of them.

    Block bounds come from the order column of ``df`` (one cheap aggregate)
    unless ``blocks`` is given, e.g. planned on a raw source before parsing.
    """
    return expand_pairs(rising_readings(df, metrics, ratio, order, tie, rows_per_block, blocks), tie)


def threshold_sweep(prev_df: DataFrame, ratios, metrics=METRICS) -> DataFrame:
    """(rule, threshold, alerts, sensors): matches that each ratio would give, per metric."""
    kinds = [(m, r) for m in metrics for r in ratios]
    per_sensor = prev_df.groupBy("id").agg(*(
        F.count_if((F.col("metric") == m) & is_sustained_rise(ratio=r)).alias(f"_n{i}")
        for i, (m, r) in enumerate(kinds)))
    return sweep_rows(per_sensor, [(m, r, F.col(f"_n{i}")) for i, (m, r) in enumerate(kinds)])


def alert_counts_by_day(matches: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Matches and distinct sensors per local date (of reading n) and metric."""
    from telemetra.functions.timeparts import local_date

    return matches.groupBy(local_date("ts", offset).alias("dt"), "metric").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("id").alias("sensors"))


def sensor_state(prev_df: DataFrame, tie: str = "seq") -> DataFrame:
    """Per ``(id, metric)``: the last reading, the one before it and the
    count, which is what an alert run needs to resume."""
    last = F.struct(F.col(tie).alias("s"), F.col("ts").alias("t"), F.col("value").alias("v"),
                    F.col(f"prev_{tie}").alias("ps"), F.col("prev_ts").alias("pt"),
                    F.col("prev_value").alias("pv"))
    # Copies share a tie value; the later copy is the one whose predecessor
    # is the other copy, so order by (tie, previous tie).
    key = F.struct(F.col(tie), F.col(f"prev_{tie}"))
    agg = prev_df.groupBy("id", "metric").agg(
        F.max_by(last, key).alias("l"), F.count(F.lit(1)).alias("readings"))
    return agg.select(
        "id", "metric",
        F.col("l.s").alias(f"last_{tie}"), F.col("l.t").alias("last_ts"), F.col("l.v").alias("last_value"),
        F.col("l.ps").alias(f"prev_{tie}"), F.col("l.pt").alias("prev_ts"), F.col("l.pv").alias("prev_value"),
        "readings")


def data_quality_by_day(df: DataFrame, offset: str = "+08:00", tie: str = "seq") -> DataFrame:
    """Per oil sensor and local date of ``ts``: rows delivered, extra copies
    of a row (same ``tie``), and per metric the null and NaN values, plus the
    device's fault markers (acidity -1.0, moisture 0.0). One aggregate."""
    from telemetra.functions.timeparts import local_date

    aggs = [F.count(F.lit(1)).alias("rows"), (F.count(F.lit(1)) - F.countDistinct(tie)).alias("copies")]
    for m in METRICS:
        aggs += [F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}_nulls"),
                 F.count(F.when(F.isnan(m), 1)).alias(f"{m}_nans")]
    aggs += [F.count(F.when(F.col("acidity") == -1.0, 1)).alias("acidity_faults"),
             F.count(F.when(F.col("moisture") == 0.0, 1)).alias("moisture_zeros")]
    return df.groupBy("id", local_date("ts", offset).alias("dt")).agg(*aggs)
