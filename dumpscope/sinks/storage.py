"""Where jobs keep their stored tables, and versioned writes that survive restarts.

Stored tables live in the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session) unless a job is given an
explicit path.  A table is a folder of versions ``v=<n>-<id>``; a version is
complete once a marker file ``_current/<n>`` names it, and the marker is
written only after the version's files are committed.  Nothing is ever
deleted or overwritten: old versions stay until an operator prunes them.  A job killed half
way leaves the previous version current, so a rerun starts from a
consistent state and never reads the folder it is writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_current"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder: spark.checkpoint.dir, else the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")



def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/dumpscope/{name}-{uuid.uuid4().hex}"


# Makes Spark remove the shuffle files of a query when it ends.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new name in the shared folder and read it back.

    What follows starts from the written rows, so a lost executor costs no rerun, and
    the shuffle files behind them free their disk space at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(CLEANUP_SETTING, None)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_SETTING)
        else:
            spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def read_marker(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(version number, folder) of the current version, or None if there is none yet."""
    fs, hpath, jvm = hadoop_fs(spark, f"{table}/{MARKER}")
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath))
    names = [n for n in names if n.isdigit()]
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{table}/{MARKER}/{names[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        folder = reader.readLine().strip()
    finally:
        stream.close()
    return int(names[-1]), folder


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the file ``path`` with ``text``, whole or not at all; an existing file is an error."""
    fs, target, jvm = hadoop_fs(spark, path)
    folder = target.getParent()
    draft = jvm.org.apache.hadoop.fs.Path(folder.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.mkdirs(folder)
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(path)


def write_marker(spark: SparkSession, table: str, version: int, folder: str) -> None:
    """Make ``folder`` current by creating the marker of ``version`` (never overwritten)."""
    commit_text(spark, f"{table}/{MARKER}/{version:010d}", folder)

