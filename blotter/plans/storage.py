"""Table storage helpers: fresh run folders, atomic publishing of Parquet
tables and existence checks, on any Hadoop-compatible file system.

A table is published by writing it under a staging name and renaming the
finished folder into place, so readers never see a half-written table and a
failed write leaves nothing at the target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted."""
    fs, p = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{work_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def staging_path(target: str) -> str:
    """A unique sibling name for staging a write to ``target``."""
    return f"{target.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (a staging folder)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``target``; fails if the target
    exists. The table appears only when complete."""
    spark = df.sparkSession
    if exists(spark, target):
        raise FileExistsError(f"target already exists: {target}")
    staging = staging_path(target)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    try:
        w.parquet(staging)
    except Exception:
        remove_own(spark, staging)
        raise
    if not rename(spark, staging, target):
        remove_own(spark, staging)
        raise OSError(f"could not publish {target}")
