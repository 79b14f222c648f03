"""Text and table sinks with an all-or-nothing commit.

A batch run writes its lines to a fresh staging folder, then makes them
visible with one directory rename into ``<out>/<yyyy-MM-dd--HH>/<run_key>``,
where the hour is the processing time of the run (the report's hourly
buckets). The rename is the commit: a rerun of the same ``run_key`` finds it
and writes nothing, and a run that stops before it leaves nothing visible, so
output is never lost or repeated. File system calls go through Hadoop's
``FileSystem`` API, so the same code works on local disks and HDFS. A
store that renames a folder file by file, as object stores do, can't commit this way.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_FORMAT = "%Y-%m-%d--%H"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def processing_bucket(now: _dt.datetime | None = None) -> str:
    """Hourly bucket name of a processing time (UTC), ``yyyy-MM-dd--HH``."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime(BUCKET_FORMAT)


def run_key_of(*parts: str) -> str:
    """A stable key for one logical run, from whatever identifies its input."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def input_key(df: DataFrame, job: str) -> str:
    """A key for one run of ``job`` over the files behind ``df``.

    It covers their paths, sizes and modification times, so other or changed
    files make another run. Spark reads these beside the rows and digests them. A
    table that isn't read from files as they are is keyed by its rows.
    """
    try:
        parts = df.select(*(f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time"))).distinct()
    except AnalysisException:
        parts = df
    row = F.xxhash64(*(F.col(c) for c in parts.columns))
    return run_key_of(job, str(tuple(parts.agg(F.count("*"), F.bit_xor(row)).first())))


def committed_run(spark: SparkSession, out_dir: str, run_key: str) -> str | None:
    """Folder holding an earlier committed run of ``run_key``, if any."""
    fs, root = _fs(spark, out_dir)
    if not fs.exists(root):
        return None
    for bucket in fs.listStatus(root):
        if not bucket.isDirectory():
            continue
        candidate = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(bucket.getPath(), run_key)
        if fs.exists(candidate):
            return str(candidate.toString())
    return None


def _commit_dir(spark: SparkSession, staging: str, final: str) -> None:
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit {staging} to {final}")


def write_text_committed(df: DataFrame, out_dir: str, run_key: str, text_col: str = "text",
                         bucket: str | None = None) -> str:
    """Write one UTF-8 line per row of ``text_col`` under ``out_dir`` once.

    Returns the committed folder (the earlier one when the run was already
    committed).
    """
    spark = df.sparkSession
    done = committed_run(spark, out_dir, run_key)
    if done:
        return done
    staging = f"{out_dir}/_staging/{run_key}-{uuid.uuid4().hex[:8]}"
    df.select(text_col).write.mode("errorifexists").text(staging)
    final = f"{out_dir}/{bucket or processing_bucket()}/{run_key}"
    _commit_dir(spark, staging, final)
    return final


def write_text_committed_by(df: DataFrame, column: str, out_dirs: dict, run_key: str,
                            text_col: str = "text", bucket: str | None = None) -> dict:
    """Like ``write_text_committed`` for several outputs at once: one write,
    split by ``column``, then one commit rename per value into its folder.

    Values missing from the data get an empty committed folder, so every
    output records that the run happened.
    """
    spark = df.sparkSession
    done = {v: committed_run(spark, d, run_key) for v, d in out_dirs.items()}
    todo = {v: d for v, d in out_dirs.items() if not done[v]}
    if not todo:
        return done
    first = next(iter(todo.values()))
    staging = f"{first}/_staging/{run_key}-{uuid.uuid4().hex[:8]}-split"
    (df.where(df[column].isin(list(todo))).select(column, text_col)
       .write.mode("errorifexists").partitionBy(column).text(staging))
    bucket = bucket or processing_bucket()
    fs, _ = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    for value, out_dir in todo.items():
        part = f"{staging}/{column}={value}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(part)):
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(part))
        final = f"{out_dir}/{bucket}/{run_key}"
        _commit_dir(spark, part, final)
        done[value] = final
    return done


def write_table_committed(df: DataFrame, out_dir: str, run_key: str) -> str:
    """Write ``df`` as a Parquet table at ``<out_dir>/<run_key>`` once."""
    spark = df.sparkSession
    final = f"{out_dir}/{run_key}"
    if path_exists(spark, final):
        return final
    staging = f"{out_dir}/_staging/{run_key}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(staging)
    _commit_dir(spark, staging, final)
    return final


def read_text_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed lines under a text output folder."""
    return spark.read.text(f"{out_dir}/[0-9]*/*", lineSep="\n")
