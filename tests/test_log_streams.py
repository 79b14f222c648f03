"""Log files arriving in a folder, read as a stream; batches re-run after a
failure change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from telemetra.plans.jobs import oil_alert_job
from telemetra.streaming.oil import OilStream

# Made-up gateway logs: one sensor, a spike, a late line and a bad line.
FILE_1 = ["T1,2020-01-30 19:00:00,25", "T1,2020-01-30 19:00:01,22", "T1,2020-01-30 19:00:02,29"]
FILE_2 = ["T1,2020-01-30 19:00:10,25", "", "T1,2020-01-30 19:00:03,40", "T1,2020-01-30 19:00:12,10"]


def _write(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    os.utime(path, (mtime, mtime))


def test_rerun_of_a_committed_batch_changes_nothing(spark, scratch_dir):
    rows = [(i + 1, "Q1", None, float(v), 100.0, 0.1) for i, v in enumerate([100, 120, 140, 160])]
    df = spark.createDataFrame(rows, "seq long, id string, ts timestamp, acidity double, denseness double, "
                                     "moisture double").withColumn("ts", F.current_timestamp())
    op = OilStream(spark, os.path.join(scratch_dir, "state"))
    op.process(df.where("seq <= 2"), 0)
    op.process(df.where("seq > 2"), 1)
    first = sorted(tuple(r) for r in op.alerts().select("match_seq", "metric", "occurrence").collect())
    op.process(df.where("seq > 2"), 1)   # the same batch again, as after a failure
    again = sorted(tuple(r) for r in op.alerts().select("match_seq", "metric", "occurrence").collect())
    assert first == again == [(3, "acidity", 1), (3, "acidity", 2), (4, "acidity", 1), (4, "acidity", 2)]
