"""Delivery checks: files against the manifest, and unusable records per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _delivery(df: DataFrame, position: str, kind: str) -> DataFrame:
    """Per file: data rows, distinct positions and the highest position."""
    per_position = df.groupBy("file_name", position).agg(F.count(F.lit(1)).alias("k"))
    return per_position.groupBy("file_name").agg(
        F.sum("k").alias(f"{kind}_rows"),
        F.count(F.lit(1)).alias(f"{kind}_delivered"),
        F.max(position).cast("long").alias(f"{kind}_max"),
    )


def dump_file_check(files: DataFrame, segments: DataFrame, lines: DataFrame) -> DataFrame:
    """file_name, kind, declared_rows, delivered_rows, repeated_rows, status.

    One row per file named by the manifest or by either delivered table.
    Status, first that applies: not_delivered, unlisted, incomplete (fewer
    rows than declared, or a gap in positions), unknown_size, excess,
    complete.
    """
    pages = _delivery(segments.select("file_name", "seq"), "seq", "pages")
    boxes = _delivery(lines.select("file_name", "line_no"), "line_no", "infobox")
    manifest = files.select("file_name", "kind", "declared_rows").withColumn("listed", F.lit(True))
    joined = manifest.join(pages, "file_name", "full_outer").join(boxes, "file_name", "full_outer")
    kind = F.coalesce(
        F.col("kind"),
        F.when(F.col("pages_rows").isNotNull(), F.lit("pages")),
        F.when(F.col("infobox_rows").isNotNull(), F.lit("infobox")),
    )
    is_pages = kind == "pages"
    rows = F.coalesce(F.when(is_pages, F.col("pages_rows")).otherwise(F.col("infobox_rows")), F.lit(0))
    delivered = F.coalesce(
        F.when(is_pages, F.col("pages_delivered")).otherwise(F.col("infobox_delivered")), F.lit(0)
    )
    # positions run from 0 (chunks) or 1 (lines); the highest one tells the expected count
    expected = F.when(is_pages, F.col("pages_max") + 1).otherwise(F.col("infobox_max"))
    out = joined.select(
        "file_name",
        kind.alias("kind"),
        F.col("declared_rows").cast("long").alias("declared_rows"),
        delivered.cast("long").alias("delivered_rows"),
        (rows - delivered).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        expected.alias("expected"),
    )
    declared = F.col("declared_rows")
    delivered_c = F.col("delivered_rows")
    gap = F.coalesce(F.col("expected") > delivered_c, F.lit(False))
    status = (
        F.when(delivered_c == 0, F.lit("not_delivered"))
        .when(~F.col("listed"), F.lit("unlisted"))
        .when(F.coalesce(delivered_c < declared, F.lit(False)) | gap, F.lit("incomplete"))
        .when(declared.isNull(), F.lit("unknown_size"))
        .when(delivered_c > declared, F.lit("excess"))
        .otherwise(F.lit("complete"))
    )
    return out.select(
        "file_name", "kind", "declared_rows", "delivered_rows", "repeated_rows", status.alias("status")
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """file_name, reason, n: unusable records per file and reason."""
    return rejects.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
