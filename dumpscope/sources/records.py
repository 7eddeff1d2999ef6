"""Framing XML page records out of chunked dump text, in parallel.

A dump file arrives as ordered text chunks ``(file_name, seq, content)``;
concatenating a file's distinct chunks in ``seq`` order gives its text.  A
record is the text from a literal start tag (``<page>``) through the first
end tag (``</page>``) after it; the search for the next record resumes after
that end tag, text between records is ignored, and a start tag with no later
end tag gives no record.

Framing is a left-to-right state machine, but its state is tiny: after any
end tag the scanner is always *outside* a record, so the record closed by an
end tag starts at the first start tag after the previous end tag.  The only
state carried from one chunk to the next is "the position of the first start
tag seen since the last end tag" (or none).  That makes the scan associative,
and it is computed as a two-level parallel prefix scan:

1. Chunks are grouped into blocks of ``block_chunks`` consecutive ``seq``
   values and hash-partitioned by ``(file_name, block)``.  Each chunk finds
   its own tags (with a few characters of look-ahead, so a tag cut by a chunk
   boundary is seen once, in the chunk where it starts), and window functions
   over the block compute the carry and the record counts as if the block
   started outside a record.
2. A small per-block summary (one row per block, no text) is scanned with a
   window per file to get each block's incoming carry and record offset, and
   is joined back to its chunks.

No task ever holds a whole file: the largest window partition is one block
of chunks, and the per-file window runs over block summaries only.  Records
that lie inside one chunk are cut out directly; records that span chunks are
assembled by one group-by keyed on their start position, which holds exactly
the pieces of that one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START_TAG = "<page>"
END_TAG = "</page>"
DEFAULT_BLOCK_CHUNKS = 1024


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _regex_literal(text: str) -> str:
    """Java regex matching ``text`` literally (every non-alphanumeric escaped)."""
    return "".join(c if c.isalnum() else "\\" + c for c in text)




def frame_records(
    segments: DataFrame,
    start_tag: str = START_TAG,
    end_tag: str = END_TAG,
    block_chunks: int = DEFAULT_BLOCK_CHUNKS,
) -> DataFrame:
    """Cut chunked files into tag-delimited records.

    ``segments`` has columns ``file_name``, ``seq`` and ``content`` and may hold
    repeated deliveries of a chunk (identical rows); a missing ``seq`` is
    simply absent from the file's text.  Returns ``file_name``,
    ``record_no`` (1, 2, ... by position in the file) and ``xml``, the
    record's exact characters including both tags.  The result does not
    depend on how the text is cut into chunks or on row order.
    """
    return frame_with_state(segments, start_tag, end_tag, block_chunks)[1]




def frame_with_state(segments, start_tag, end_tag, block_chunks):
    """(per-chunk scan state, records) of :func:`frame_records`."""
    if not start_tag or not end_tag:
        raise ValueError("start and end tags must be non-empty")
    look_len = max(len(start_tag), len(end_tag)) - 1
    s_sql = _sql_literal(start_tag)
    e_sql = _sql_literal(end_tag)
    e_re = _sql_literal(_regex_literal(end_tag))

    by_block = Window.partitionBy("file_name", "blk").orderBy("seq")
    running = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    after = by_block.rowsBetween(1, Window.unboundedFollowing)
    by_file = Window.partitionBy("file_name").orderBy("blk")
    running_b = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_b = by_file.rowsBetween(Window.unboundedPreceding, -1)
    after_b = by_file.rowsBetween(1, Window.unboundedFollowing)

    # -- level 1a: one exchange on (file_name, blk) that also drops repeated
    #    chunks; gather look-ahead text from the following chunks of the block.
    chunks = (
        segments.select("file_name", "seq", "content")
        # an empty chunk adds nothing, and would use up the look-ahead over the next ones
        .filter(F.col("content") != "")
        .withColumn("blk", F.floor(F.col("seq") / F.lit(block_chunks)).cast("long"))
        # the only exchange of chunk text: repeated deliveries are dropped by
        # partial aggregation before the shuffle, so copies of one chunk never
        # pile up in one task; the rows stay hash-partitioned by (file, block)
        .groupBy("file_name", "blk")
        .agg(F.collect_set(F.struct("seq", "content")).alias("_chunks"))
        .select("file_name", "blk", F.explode("_chunks").alias("_c"))
        .select("file_name", "blk", "_c.seq", "_c.content")
        .withColumn("_prev_seq", F.lag("seq").over(by_block))
        .filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
        .drop("_prev_seq")
        .withColumn(
            "look_local",
            F.substring(
                F.concat_ws(
                    "",
                    F.collect_list(F.substring("content", 1, look_len)).over(
                        by_block.rowsBetween(1, look_len)
                    ),
                ),
                1,
                look_len,
            ),
        )
    )

    # -- level 2a: the first characters of the next block of the same file.
    heads = (
        chunks.groupBy("file_name", "blk")
        .agg(
            F.min_by(
                F.substring(F.concat("content", "look_local"), 1, look_len), F.col("seq")
            ).alias("head")
        )
        # short chunks may leave less than a tag in a block, so several may be needed
        .withColumn(
            "next_head",
            F.concat_ws("", F.collect_list("head").over(by_file.rowsBetween(1, look_len))),
        )
        .select("file_name", "blk", "next_head")
    )

    # -- per chunk: its tags.  A tag belongs to the chunk holding its first
    #    character; `text` extends the chunk by enough look-ahead to see it.
    tagged = (
        chunks.join(heads, ["file_name", "blk"], "left")
        .withColumn(
            "text",
            F.concat(
                "content",
                F.substring(
                    F.concat(F.col("look_local"), F.coalesce(F.col("next_head"), F.lit(""))),
                    1,
                    look_len,
                ),
            ),
        )
        .drop("look_local", "next_head")
        .withColumn("pieces", F.expr(f"split(text, {e_re}, -1)"))
        .withColumns(
            {
                "m": F.size("pieces") - 1,
                "p0": F.element_at("pieces", 1),
                "plast": F.element_at("pieces", -1),
            }
        )
        .withColumns(
            {
                "has_end": F.col("m") > 0,
                "s0": (F.col("m") > 0) & (F.expr(f"instr(p0, {s_sql})") > 0),
                "cand_pos": F.length("text")
                - F.length("plast")
                + F.expr(f"instr(plast, {s_sql})"),
                "cand_ok": (F.expr(f"instr(plast, {s_sql})") > 0)
                & (
                    F.length("text") - F.length("plast") + F.expr(f"instr(plast, {s_sql})")
                    <= F.length("content")
                ),
                "last_stop": F.length("text") - F.length("plast"),
                "n_mid": F.when(
                    F.col("m") >= 2,
                    F.expr(f"size(filter(slice(pieces, 2, m - 1), p -> instr(p, {s_sql}) > 0))"),
                ).otherwise(F.lit(0)),
            }
        )
        .drop("text", "plast")
    )

    # -- level 1b: scan within the block, assuming it starts outside a record.
    #    g counts end-tag chunks so far; the carry after a chunk is the first
    #    start candidate since the last end-tag chunk, found with a running
    #    max over (g, has-candidate, -seq).
    has_end_i = F.col("has_end").cast("int")
    key = F.struct(
        F.col("g"),
        F.col("cand_ok").cast("int").alias("ok"),
        (-F.col("seq")).alias("neg_seq"),
        F.col("cand_pos").alias("pos"),
    )
    scanned = (
        tagged.withColumn("g", F.sum(has_end_i).over(running))
        .withColumn("_mx", F.max(key).over(running))
        .withColumn(
            "out_local",
            F.when(
                F.col("_mx.ok") == 1,
                F.struct((-F.col("_mx.neg_seq")).alias("seq"), F.col("_mx.pos").alias("pos")),
            ),
        )
        .drop("_mx")
        .withColumns(
            {
                "in_local": F.lag("out_local").over(by_block),
                "g_prev": F.coalesce(F.lag("g").over(by_block), F.lit(0)),
                "end_after_local": F.coalesce(F.max(has_end_i).over(after), F.lit(0)) == 1,
            }
        )
        .withColumn(
            "n_local",
            F.col("n_mid")
            + F.when(F.col("has_end") & (F.col("in_local").isNotNull() | F.col("s0")), 1).otherwise(0),
        )
        .withColumn("before_local", F.coalesce(F.sum("n_local").over(before), F.lit(0)))
    )

    # -- level 2b: scan the block summaries of each file.
    blocks = (
        scanned.groupBy("file_name", "blk")
        .agg(
            F.max("has_end").alias("has_end_b"),
            F.max_by("out_local", "seq").alias("out_b"),
            F.sum("n_local").alias("n_local_b"),
            F.max(
                F.when(
                    F.col("has_end") & (F.col("g") == 1),
                    F.col("in_local").isNull() & ~F.col("s0"),
                )
            ).alias("fix_b"),
        )
        .withColumn("G", F.sum(F.col("has_end_b").cast("int")).over(running_b))
        .withColumn(
            "_mxb",
            F.max(
                F.struct(
                    F.col("G"),
                    F.col("out_b").isNotNull().cast("int").alias("ok"),
                    (-F.col("blk")).alias("neg_blk"),
                    F.col("out_b").alias("carry"),
                )
            ).over(running_b),
        )
        .withColumn("carry_out_b", F.when(F.col("_mxb.ok") == 1, F.col("_mxb.carry")))
        .withColumn("blk_in", F.lag("carry_out_b").over(by_file))
        .withColumn("fix_b", F.col("blk_in").isNotNull() & F.coalesce(F.col("fix_b"), F.lit(False)))
        .withColumn("n_b", F.col("n_local_b") + F.col("fix_b").cast("long"))
        .withColumn("rec_off", F.coalesce(F.sum("n_b").over(before_b), F.lit(0)))
        .withColumn(
            "end_after_b",
            F.coalesce(F.max(F.col("has_end_b").cast("int")).over(after_b), F.lit(0)) == 1,
        )
        .select("file_name", "blk", "blk_in", "fix_b", "rec_off", "end_after_b")
    )

    full = (
        scanned.join(blocks, ["file_name", "blk"], "left")
        .withColumn(
            "carry_in",
            F.when(F.col("g_prev") == 0, F.coalesce(F.col("blk_in"), F.col("in_local"))).otherwise(
                F.col("in_local")
            ),
        )
        .withColumn(
            "rec_before",
            (
                F.col("rec_off")
                + F.col("before_local")
                + F.when((F.col("g_prev") >= 1) & F.col("fix_b"), 1).otherwise(0)
            ).cast("long"),
        )
        .withColumn("end_after", F.col("end_after_local") | F.col("end_after_b"))
    )

    # -- records inside one chunk: the pieces between two end tags that hold
    #    a start tag, plus the first piece when no record is open.
    first_local = F.when(
        F.col("has_end") & F.col("carry_in").isNull() & F.col("s0"),
        F.array(F.expr(f"concat(substr(p0, instr(p0, {s_sql})), {e_sql})")),
    ).otherwise(F.array().cast("array<string>"))
    mids = F.when(
        F.col("m") >= 2,
        F.expr(
            f"transform(filter(slice(pieces, 2, m - 1), p -> instr(p, {s_sql}) > 0),"
            f" p -> concat(substr(p, instr(p, {s_sql})), {e_sql}))"
        ),
    ).otherwise(F.array().cast("array<string>"))
    base_no = F.col("rec_before") + F.when(
        F.col("has_end") & F.col("carry_in").isNotNull(), 1
    ).otherwise(0)
    local = (
        full.select("file_name", base_no.alias("base_no"), F.concat(first_local, mids).alias("xs"))
        .select("file_name", "base_no", F.posexplode("xs").alias("pos", "xml"))
        .select(
            "file_name",
            (F.col("base_no") + F.col("pos") + 1).cast("long").alias("record_no"),
            "xml",
        )
    )

    # -- records spanning chunks: each chunk contributes at most two pieces,
    #    keyed by the start position of the record they belong to.
    cont = F.when(
        F.col("carry_in").isNotNull() & (F.col("has_end") | F.col("end_after")),
        F.struct(
            F.col("carry_in.seq").alias("kseq"),
            F.col("carry_in.pos").alias("kpos"),
            F.col("seq").alias("seq"),
            F.when(F.col("has_end"), F.expr("substr(content, 1, length(p0))"))
            .otherwise(F.col("content"))
            .alias("piece"),
            F.when(F.col("has_end"), F.col("rec_before") + 1).cast("long").alias("rec"),
        ),
    )
    opens = F.when(
        F.col("cand_ok") & (F.col("has_end") | F.col("carry_in").isNull()) & F.col("end_after"),
        F.struct(
            F.col("seq").alias("kseq"),
            F.col("cand_pos").alias("kpos"),
            F.col("seq").alias("seq"),
            F.expr("substr(content, cand_pos)").alias("piece"),
            F.lit(None).cast("long").alias("rec"),
        ),
    )
    spanning = (
        full.select("file_name", F.explode(F.array(cont, opens)).alias("pc"))
        .filter(F.col("pc").isNotNull())
        .select("file_name", "pc.*")
        .groupBy("file_name", "kseq", "kpos")
        .agg(
            F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("parts"),
            F.max("rec").alias("record_no"),
        )
        .select(
            "file_name",
            F.col("record_no").cast("long"),
            F.concat(
                F.array_join(F.transform("parts", lambda p: p["piece"]), ""), F.lit(end_tag)
            ).alias("xml"),
        )
    )
    return full, local.unionByName(spanning)
