"""Session-level helpers: recommended settings, the shared work folder and lineage cuts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session should carry for these jobs: UTC session time, ANSI
# semantics and adaptive execution (runtime coalescing, skew-join splitting, and
# broadcast decisions from measured sizes).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on ``spark``."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    When a local session names none, a fresh temporary folder is created and registered as the
    checkpoint folder. On a cluster such a folder would exist on one machine only, so there the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="shoplake-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/shoplake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, folder: str, name: str, root: str | None = None) -> str:
    """The lasting path of a table made from the raw tables in ``folder``.

    It lies under ``root``, by default in the folder that ``spark.checkpoint.dir`` names, and is
    the same in every run over the same ``folder``.
    """
    base = root or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/shoplake-tables/{source}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (survives executor loss) and return it with a short plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
