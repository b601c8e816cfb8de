"""File-system helpers for tables kept as folders of Parquet files.

Spark's writers give job-level atomicity for one output folder. On top of that,
a *versioned* table keeps each full rewrite in its own folder ``v000001``,
``v000002`` and so on, and readers take the newest committed version. A rewrite
is staged under a private name and renamed into place, so readers see either the
old version or the new one, never a mix and never an empty table. Appends add a
``load-<id>`` folder inside the current version without touching existing files.
"""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v"
_VERSION_DIGITS = 6
_APPLIED = "_applied"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a folder in one step; False when ``dst`` already exists, an error
    when it fails otherwise. Missing parents of ``dst`` are created."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    fs.mkdirs(d.getParent())
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(s), fs.makeQualified(d), no_options)
    except Py4JJavaError as e:
        if fs.exists(d) and fs.exists(s):
            return False
        raise OSError(f"cannot rename {src} to {dst}: {e.java_exception}") from e
    return True


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created itself."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def fingerprint(spark: SparkSession, *paths: str, salt: str = "") -> str:
    """Identity of all files at or below the paths: name, size and modification time."""
    h = hashlib.sha256(salt.encode())
    for path in paths:
        fs, p = _jvm_path(spark, path)
        files = []
        for found in fs.globStatus(p) or []:
            below = fs.listFiles(found.getPath(), True)
            while below.hasNext():
                f = below.next()
                files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}\n")
        h.update("".join(sorted(files)).encode())
    return h.hexdigest()[:24]


# Versioned tables ----------------------------------------------------------------


def _version_name(n: int) -> str:
    return f"{_VERSION_PREFIX}{n:0{_VERSION_DIGITS}d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def current_version_dir(spark: SparkSession, root: str) -> str:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root}/{_version_name(versions[-1])}"


def publish_version(spark: SparkSession, staging: str, root: str) -> str:
    """Move a complete staged folder into place as the next version."""
    while True:
        versions = committed_versions(spark, root)
        target = f"{root}/{_version_name((versions[-1] if versions else 0) + 1)}"
        if rename(spark, staging, target):
            return target


def publish_as(spark: SparkSession, staging: str, root: str, number: int) -> bool:
    """Move a complete staged folder into place as version ``number``; False when that
    version exists, so that a writer notices another one that was faster."""
    return rename(spark, staging, f"{root}/{_version_name(number)}")


def write_version(df: DataFrame, root: str, load: str = "base") -> str:
    """Write ``df`` as the next version of the table at ``root``.

    The new version remembers the names of all loads it replaces, so that a load
    that is tried again later adds nothing. Loads appended while ``df`` was being
    written are carried over.

    The data is staged in a private folder and renamed to the next free version
    number once Spark has committed it. ``df`` may read the current version: the
    new one is always a different folder.
    """
    spark = df.sparkSession
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    versions = committed_versions(spark, root)
    replaced = f"{root}/{_version_name(versions[-1])}" if versions else None
    loads = applied_loads(spark, replaced) if replaced else set()
    df.write.mode("errorifexists").parquet(f"{staging}/load-{load}")
    for name in loads:
        fs, p = _jvm_path(spark, f"{staging}/{_APPLIED}/{name}")
        fs.mkdirs(p)
    target = publish_version(spark, staging, root)
    for name in (applied_loads(spark, replaced) - loads) if replaced else ():
        spark.read.schema(df.schema).parquet(f"{replaced}/load-{name}").write.parquet(f"{target}/load-{name}")
    return target


def applied_loads(spark: SparkSession, version: str) -> set[str]:
    """Names of the loads a version holds or has replaced."""
    own = {n.removeprefix("load-") for n in list_dirs(spark, version) if n.startswith("load-")}
    return own - {"base"} | set(list_dirs(spark, f"{version}/{_APPLIED}"))


def append_load(df: DataFrame, root: str, load: str) -> str:
    """Add ``df`` to the current version as folder ``load-<load>``.

    Re-running with the same ``load`` id replaces only that folder, so a retried
    micro-batch or job does not duplicate documents. A load that the current
    version has replaced is not added again.
    """
    version = current_version_dir(df.sparkSession, root)
    target = f"{version}/load-{load}"
    if load in list_dirs(df.sparkSession, f"{version}/{_APPLIED}"):
        return version
    df.write.mode("overwrite").parquet(target)
    return target


def read_version(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the newest committed version with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(current_version_dir(spark, root))
    )
