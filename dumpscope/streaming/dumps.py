"""Keep page-derived results current while dump chunks arrive as a stream.

Chunks ``(file_name, seq, content, loaded_at)`` arrive in any order, over
many micro-batches, possibly repeated.  A file contributes only its
*settled* chunks: those from seq 0 up to, not including, its first missing
seq.  A record is framed once every chunk it spans is settled, and is then
parsed once; unusable records go to the quarantine, usable pages feed the
running counts and the current page table.

Running results are kept as per-batch deltas (counts, or the winning page
per wiki and title) and merged when read, so a micro-batch never rewrites
the whole result.  Per file the job keeps a small progress row: how many chunks are settled,
where scanning resumes (just after the last end tag seen, where the scanner
is always outside a record) and how many records it has emitted.  Each
micro-batch frames only the text from the resume point through the newly
settled chunks, so long files are never rescanned.

Exactly-once: every micro-batch writes its output into fresh folders and
then creates a marker ``_batches/<batch id>`` naming them; readers use only
folders named by markers.  A batch replayed after a restart finds its
marker and is skipped, and a batch that died before its marker is redone
into new folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.operators.pages import PAGE_COLUMNS, page_and_reject_rows, parse_records
from dumpscope.operators.titles import latest_pages
from dumpscope.sinks.storage import commit_text, hadoop_fs
from dumpscope.sources.records import END_TAG, frame_with_state

SEGMENT_SCHEMA = "file_name string, seq int, content string, loaded_at timestamp_ntz"
CHUNK_SCHEMA = "file_name string, seq int, content string"
PROGRESS_SCHEMA = "file_name string, upto long, resume_seq long, resume_skip long, emitted long"
PAGE_SCHEMA = (
    "file_name string, record_no bigint, wiki string, title string, revision_ts string,"
    " categories array<string>, crosslanguages array<string>"
)
REJECT_SCHEMA = "file_name string, record_no bigint, reason string, xml string"
COUNT_SCHEMA = "key string, n bigint"



class DumpStreamState:
    """The committed state of one chunk stream, kept under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.dir = state_dir.rstrip("/")

    # -- markers
    def markers(self) -> list[dict]:
        fs, hpath, jvm = hadoop_fs(self.spark, f"{self.dir}/_batches")
        if not fs.exists(hpath):
            return []
        out = []
        for st in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            if not st.getPath().getName().isdigit():
                continue
            stream = fs.open(st.getPath())
            try:
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                out.append(json.loads(reader.readLine()))
            finally:
                stream.close()
        return out

    def committed(self, batch_id: int) -> bool:
        fs, hpath, _ = hadoop_fs(self.spark, f"{self.dir}/_batches/{batch_id:012d}")
        return bool(fs.exists(hpath))

    def commit(self, batch_id: int, folders: dict) -> None:
        commit_text(self.spark, f"{self.dir}/_batches/{batch_id:012d}", json.dumps(folders))

    # -- tables
    def _paths(self, key: str, sub: str = "") -> list[str]:
        return [f"{self.dir}/{m[key]}{sub}" for m in self.markers() if m.get(key)]

    def read(self, paths: list[str], schema: str) -> DataFrame:
        paths = [p for p in paths if _has(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest(self, key: str, schema: str) -> DataFrame:
        return self.read(self._paths(key)[-1:], schema)

    def live_chunks(self) -> DataFrame:
        """Chunks from each file's resume point on: all that later batches can need."""
        return self._latest("live", CHUNK_SCHEMA)

    def progress(self) -> DataFrame:
        return self._latest("progress", PROGRESS_SCHEMA)

    def pages(self) -> DataFrame:
        return self.read(self._paths("parsed", "/part=pages"), PAGE_SCHEMA).select(*PAGE_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.read(self._paths("parsed", "/part=quarantine"), REJECT_SCHEMA).select(
            "file_name", "record_no", "reason", "xml"
        )

    def totals(self, report: str) -> DataFrame:
        """key, n: the running counts, the sum of every committed batch's counts."""
        deltas = self.read(self._paths(f"counts_{report}"), COUNT_SCHEMA)
        return deltas.groupBy("key").agg(F.sum("n").cast("long").alias("n"))

    def latest_pages(self, files: DataFrame) -> DataFrame:
        """The current page per (wiki, title) over every committed batch's winners."""
        candidates = self.read(self._paths("winners"), PAGE_SCHEMA).select(*PAGE_COLUMNS)
        return latest_pages(candidates, files)


def _grown_files(live: DataFrame, old: DataFrame) -> DataFrame:
    """Files whose settled prefix grew, with their old progress and new chunk count.

    All chunks before a file's old count are settled, so only the live chunks
    at or after it are looked at: the new count is the first missing seq.
    """
    prior = old.select(
        "file_name", "upto", "resume_seq", "resume_skip", "emitted"
    )
    seqs = (
        live.select("file_name", F.col("seq").cast("long").alias("seq"))
        .distinct()
        .join(prior, "file_name", "left")
        .withColumn("old_upto", F.coalesce(F.col("upto"), F.lit(0)).cast("long"))
        .filter(F.col("seq") >= F.col("old_upto"))
        .select("file_name", "seq", "old_upto")
    )
    nxt = seqs.select("file_name", (F.col("seq") + 1).alias("seq"), "old_upto")
    ends = nxt.join(seqs.select("file_name", "seq"), ["file_name", "seq"], "left_anti")
    grown = (
        seqs.filter(F.col("seq") == F.col("old_upto"))
        .select("file_name")
        .join(ends, "file_name")
        .groupBy("file_name")
        .agg(F.min("seq").alias("new_upto"))
    )
    return grown.join(prior, "file_name", "left").select(
        "file_name",
        "new_upto",
        F.coalesce(F.col("resume_seq"), F.lit(0)).cast("long").alias("resume_seq"),
        F.coalesce(F.col("resume_skip"), F.lit(0)).cast("long").alias("resume_skip"),
        F.coalesce(F.col("emitted"), F.lit(0)).cast("long").alias("emitted"),
    )


def _write(df: DataFrame, path: str, part: str | None = None) -> None:
    w = df.write.mode("errorifexists")
    if part:
        w = w.partitionBy(part)
    w.parquet(path)


def process_batch(
    state: DumpStreamState,
    batch: DataFrame,
    batch_id: int,
    files: DataFrame,
    reports: dict[str, Callable[[DataFrame], DataFrame]],
    keep_latest: bool,
) -> None:
    """Handle one micro-batch of chunks (see the module docstring)."""
    spark = state.spark
    if state.committed(batch_id):
        return
    tag = f"{batch_id:012d}-{uuid.uuid4().hex}"
    folders: dict[str, str] = {}

    def path(key):
        folders[key] = f"{key}/{tag}"
        return f"{state.dir}/{folders[key]}"

    old = state.progress()
    staged = path("staged")
    _write(
        state.live_chunks()
        .unionByName(batch.select("file_name", "seq", "content"))
        .dropDuplicates(["file_name", "seq"]),
        staged,
    )
    live = spark.read.schema(CHUNK_SCHEMA).parquet(staged)

    grown_path = path("grown")
    _write(_grown_files(live, old), grown_path)
    grown = spark.read.parquet(grown_path)

    # the text from each grown file's resume point through its settled chunks
    text = (
        live.join(grown, "file_name")
        .filter((F.col("seq") >= F.col("resume_seq")) & (F.col("seq") < F.col("new_upto")))
        .select(
            "file_name",
            "seq",
            F.when(F.col("seq") == F.col("resume_seq"), F.expr("substr(content, resume_skip + 1)"))
            .otherwise(F.col("content"))
            .alias("content"),
        )
    )
    full, records = frame_with_state(text, "<page>", END_TAG, 1024)
    numbered = records.join(grown.select("file_name", "emitted"), "file_name").select(
        "file_name", (F.col("record_no") + F.col("emitted")).alias("record_no"), "xml"
    )
    parsed = parse_records(numbered)
    out = path("parsed")
    nothing = {
        "wiki": "string", "title": "string", "revision_ts": "string",
        "categories": "array<string>", "crosslanguages": "array<string>",
        "reason": "string", "xml": "string", "e_seq": "long", "e_stop": "long", "e_len": "long",
    }

    def blank(*present):
        return [F.lit(None).cast(t).alias(c) for c, t in nothing.items() if c not in present]

    # pages and rejects in one pass over the parsed records; the positions of
    # the last end tags come from the framing state, written in the same job
    rows_part = page_and_reject_rows(parsed, files).select(
        *[c for c in ["file_name", "record_no", *PAGE_COLUMNS[2:], "reason", "xml"]],
        *blank(*PAGE_COLUMNS, "reason", "xml"),
        "part",
    )
    ends_part = (
        full.filter(F.col("has_end"))
        .groupBy("file_name")
        .agg(F.max_by(F.struct("seq", "last_stop", F.length("content").alias("len")), "seq").alias("e"))
        .select(
            "file_name",
            F.lit(None).cast("long").alias("record_no"),
            *blank("e_seq", "e_stop", "e_len"),
            F.col("e.seq").cast("long").alias("e_seq"),
            F.col("e.last_stop").cast("long").alias("e_stop"),
            F.col("e.len").cast("long").alias("e_len"),
            F.lit("ends").alias("part"),
        )
    )
    combined = rows_part.unionByName(ends_part)
    _write(combined, out, "part")
    batch_pages = state.read([f"{out}/part=pages"], PAGE_SCHEMA).select(*PAGE_COLUMNS)
    # every framed record is a page or a reject, so the highest record_no
    # written per file is the number of records emitted so far
    last_no = (
        state.read([f"{out}/part=pages", f"{out}/part=quarantine"], "file_name string, record_no bigint")
        .groupBy("file_name")
        .agg(F.max("record_no").alias("record_no"))
    )

    # resume after the last end tag of the framed text, in whole-chunk offsets
    ends = (
        state.read([f"{out}/part=ends"], "file_name string, e_seq long, e_stop long, e_len long")
        .join(grown.select("file_name", "resume_seq", "resume_skip"), "file_name")
        .select(
            "file_name",
            "e_seq",
            F.col("e_stop").alias("stop"),
            F.col("e_len").alias("len"),
            F.when(F.col("e_seq") == F.col("resume_seq"), F.col("resume_skip"))
            .otherwise(F.lit(0))
            .alias("cut"),
        )
    )
    straddles = F.col("stop") >= F.col("len")
    moved = (
        grown.join(ends, "file_name", "left")
        .join(last_no, "file_name", "left")
        .select(
            "file_name",
            F.col("new_upto").alias("upto"),
            F.when(F.col("e_seq").isNull(), F.col("resume_seq"))
            .when(straddles, F.col("e_seq") + 1)
            .otherwise(F.col("e_seq"))
            .cast("long")
            .alias("resume_seq"),
            F.when(F.col("e_seq").isNull(), F.col("resume_skip"))
            .when(straddles, F.col("stop") - F.col("len"))
            .otherwise(F.col("stop") + F.col("cut"))
            .cast("long")
            .alias("resume_skip"),
            F.coalesce(F.col("record_no"), F.col("emitted")).cast("long").alias("emitted"),
        )
    )
    progress_path = path("progress")
    _write(
        old.join(moved.select("file_name"), "file_name", "left_anti").unionByName(moved),
        progress_path,
    )
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)

    # keep only chunks a later batch can need: from each file's resume point on
    keep = live.join(progress.select("file_name", "resume_seq"), "file_name", "left").filter(
        F.col("resume_seq").isNull() | (F.col("seq") >= F.col("resume_seq"))
    )
    _write(keep.select("file_name", "seq", "content"), path("live"))

    # each batch stores only its own contribution, so a batch costs what it
    # brings, not the size of the results: counts add up, and the winner per
    # (wiki, title) of all batches is the winner among the batches' winners
    for name, report in reports.items():
        _write(report(batch_pages).toDF("key", "n"), path(f"counts_{name}"))

    if keep_latest:
        _write(latest_pages(batch_pages, files).select(*PAGE_COLUMNS), path("winners"))

    state.commit(batch_id, folders)


def _has(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def run_dump_stream(
    spark: SparkSession,
    source_dir: str,
    files: DataFrame,
    state_dir: str,
    reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    keep_latest: bool = False,
    files_per_batch: int = 1,
) -> DumpStreamState:
    """Process every chunk file now in ``source_dir`` (oldest first) and stop.

    ``source_dir`` holds Parquet files of dump_segments rows as they were
    delivered.  Progress lives in ``state_dir`` (Spark's offsets under
    ``_checkpoint`` and the committed batches), so calling this again after
    a stop, or when more files have arrived, resumes where it left off.
    """
    reports = reports or {}
    state = DumpStreamState(spark, state_dir)
    stream = (
        spark.readStream.schema(SEGMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(state, df, batch_id, files, reports, keep_latest)
        )
        .option("checkpointLocation", f"{state.dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
