"""Job settings shared by the batch and streaming jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Default inactivity gap and state retention, in milliseconds.
DEFAULT_GAP_MS = 70_000_000
DEFAULT_RETENTION_MS = 700_000_000

# Money is summed exactly in this decimal type and reported as double, so totals
# do not depend on the order in which partitions are combined.
MONEY_TYPE = "decimal(38,18)"


@dataclass(frozen=True)
class SessionSettings:
    """Inactivity gap and retention of a sessionization job.

    ``gap_ms``: a new session starts where the silence between two events of a
    key exceeds it; a silence of exactly ``gap_ms`` stays in the session.
    ``retention_ms``: how long after an event a late transaction may still arrive.
    """

    gap_ms: int = DEFAULT_GAP_MS
    retention_ms: int = DEFAULT_RETENTION_MS

    def __post_init__(self) -> None:
        if not isinstance(self.gap_ms, int) or not isinstance(self.retention_ms, int):
            raise TypeError("gap_ms and retention_ms must be integers")
        if not 0 < self.gap_ms <= self.retention_ms:
            raise ValueError(
                f"need 0 < gap_ms <= retention_ms, got gap_ms={self.gap_ms}, "
                f"retention_ms={self.retention_ms}"
            )


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor can reach.

    It is read from ``spark.checkpoint.dir``. When the session has none (a local
    run), a fresh temporary folder is created and set as the checkpoint dir.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionflow-"))
        path = spark.sparkContext.getCheckpointDir()
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared dir for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
