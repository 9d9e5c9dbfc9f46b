"""Where jobs keep intermediates and exports.

Lineage cuts, named intermediate tables and stored outputs live below the shared folder the
cluster names in ``spark.checkpoint.dir`` (or, failing that, the SQL warehouse folder).  Every job run takes a fresh folder of its own, so
reruns never need to delete anything; a named table is re-pointed at the new run's data.
Exports go below ``pathlight.export.dir`` when it is set, else below the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

EXPORT_DIR_CONF = "pathlight.export.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When the session names none, the session's warehouse folder (``spark.sql.warehouse.dir``,
    where managed tables live) is used instead, so stored steps always land in storage the
    deployment already treats as durable.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "pathlight_work")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<root>/pathlight/<job>/run-<time>-<id>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(work_root(spark), "pathlight", job,
                        f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def export_root(spark: SparkSession) -> str:
    """Folder receiving dashboard exports."""
    configured = spark.conf.get(EXPORT_DIR_CONF, None)
    return configured or os.path.join(work_root(spark), "pathlight", "exports")


def new_export_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one export; the one with the latest time in its name is current."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(export_root(spark), f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` if not done yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_root(spark), "pathlight", "rdd-checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder (survives executor
    loss, unlike a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_named_table(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``run_dir`` and register it as temporary view ``name``.

    The view replaces any earlier one of that name, so a rerun re-points the name at its own
    data.  Returns the stored table, read back, so later steps read what was saved.
    """
    path = os.path.join(run_dir, name)
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def drop_named_table(spark: SparkSession, name: str) -> bool:
    """Forget the temporary view ``name`` if present; True when one was dropped."""
    return spark.catalog.dropTempView(name)
