"""Reading raw text files: extract lines and tag-delimited XML records.

For data that arrives as files rather than as the chunk and line tables,
these readers split the files in parallel with Spark's text source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.sources.records import END_TAG, START_TAG, frame_records

# Places in a file, of which each byte has two, that are scanned as one block.
BLOCK_PLACES = 1 << 26


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """file_name, line_no, line: one row per text line of the files under ``path``, blank lines included.

    Lines end at LF, CR LF or CR.  ``line_no`` tells the lines apart, but doesn't count them.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def scan_chunks(spark: SparkSession, path: str | list[str], cut: str) -> DataFrame:
    """file_name, seq, content: the text of each file under ``path``, in pieces that end with ``cut``.

    ``seq`` rises along a file.  The last piece gets a ``cut`` that the file may not have.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the pieces of one split of a file follow each other, and are fewer than its places
        split, n = None, 0
        for batch in batches:
            names, starts = batch.column("file_name").to_pylist(), batch.column("start").to_pylist()
            seq = np.empty(batch.num_rows, np.int64)
            for at, own in enumerate(zip(names, starts)):
                split, n = own, n + 1 if own == split else 0
                seq[at] = 2 * own[1] + n
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), pa.array(seq), batch.column("piece")], ["file_name", "seq", "piece"])

    pieces = spark.read.text(path, lineSep=cut).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("piece"),
    )
    placed_pieces = pieces.mapInArrow(placed, "file_name string, seq bigint, piece string")
    return placed_pieces.select("file_name", "seq", F.concat("piece", F.lit(cut)).alias("content"))


def scan_tagged_records(
    spark: SparkSession, path: str | list[str], start_tag: str = START_TAG, end_tag: str = END_TAG
) -> DataFrame:
    """file_name, record_no, xml: the ``start_tag ... end_tag`` records of the files under ``path``.

    Records are those of :func:`dumpscope.sources.records.frame_records`, however the
    files are split for reading.  Pieces are cut before the last character of each end
    tag.  So the end of a file completes no tag, and a record still open there gives
    nothing.  Tags need two characters at least.  ``file_name`` is the whole path.
    """
    if len(end_tag) < 2:
        raise ValueError("the end tag needs two characters at least")
    return frame_records(scan_chunks(spark, path, end_tag[:-1]), start_tag, end_tag, BLOCK_PLACES)
