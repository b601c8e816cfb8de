"""Where jobs put the tables they write.

Every job writes below the shared folder the session names in
``spark.checkpoint.dir``; that folder is visible to all executors, so written
tables and checkpoints survive the loss of any one machine. On a cluster a
session without the setting is an error; only a local-mode session, whose tasks
all run on one machine, gets a scratch folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = "listingkit"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # SparkContext appends its own application folder; use its parent.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder shared by all executors"
            )
        # A local session runs on one machine, so its own scratch folder is shared
        # by every task; give it one for this session.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share output paths."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{PACKAGE_DIR}/runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def materialized_dir(spark: SparkSession, name: str, fingerprint: str) -> str:
    """Folder of a table derived once from inputs with the given fingerprint."""
    return f"{shared_root(spark)}/{PACKAGE_DIR}/materialized/{name}/{fingerprint}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder, also when the
    setting was made after the SparkContext started."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/{PACKAGE_DIR}/checkpoints")
