"""Spark session settings the jobs are written for, and where jobs keep state.

The jobs only use the public DataFrame API, so any session works. These
settings are the ones that matter for them: UTC timestamps (every time in
the feed is UTC), adaptive execution (partition coalescing, skew-join
splitting, and broadcasts re-checked against measured sizes), last-wins for
repeated JSON object keys (as a JSON decoder treats them), and no row cap on
the recursive ingredient-tree query.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins broadcast a side only under a size check: the planner's estimate
    # at plan time, then the measured shuffle size when adaptive execution
    # re-plans. The explicit broadcast hints in the jobs are on tables of
    # bounded size (one row per taxonomy, per partition, per allergen).
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Ingredient trees are unfolded by a recursive query over every product.
    "spark.sql.cteRecursionRowLimit": "-1",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "larder",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and streaming checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only when the session names none (a local run
    or a test) is a fresh local folder created and registered as the
    checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="larder-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared state root."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
