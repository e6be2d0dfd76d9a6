"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "blotter", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset and let the launcher choose it; set
    ``shuffle_partitions`` to roughly input size / 128 MB (AQE coalesces small
    ones at run time).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: the checkpoint folder of the session.

    Jobs write staging data, stream checkpoints and intermediate tables there,
    so that every executor can read them and they survive a lost executor.
    On a cluster ``spark.checkpoint.dir`` must name it; a local session without
    one uses a folder under its warehouse location.
    """
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set from ``spark.checkpoint.dir`` or, in a local
    session without it, under ``spark.sql.warehouse.dir``."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base and sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_blotter_checkpoints"
        sc.setCheckpointDir(base)
        d = sc.getCheckpointDir()
    return d.rstrip("/")
