"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every gridcast session wants: adaptive execution (partition
# coalescing and skew-join splitting at run time), no web UI, and the
# RocksDB state store so streaming state lives off-heap and scales with keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Constraint inference over the wide feature tables (dozens of derived
    # columns) makes the optimizer's work grow very fast; the filters it would
    # add are never selective here.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridcast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with gridcast's defaults.

    On a cluster pass ``master=None`` and let spark-submit decide; locally
    pass e.g. ``"local[8]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: tables and checkpoints must live
    where every executor can read them. Only a local-mode session without
    the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="gridcast-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables written by gridcast jobs.

    ``spark.gridcast.work.dir`` keeps models, merged tables and stream checkpoints
    from one session to the next; without it they go with the session's own
    checkpoint folder.
    """
    base = spark.conf.get("spark.gridcast.work.dir", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "gridcast-work")
    return os.path.join(base, *parts)


def data_tag(data_dir: str) -> str:
    """Short stable name for the tables kept for one landing folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work folder (one per call)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
