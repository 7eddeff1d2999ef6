"""Key-sorted text reports: one ``key<sep>value`` line per row, no header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def report_lines(df: DataFrame, key: str, value: str, sep: str = "\t") -> DataFrame:
    """One ``value`` text column per row, ordered by ``key``; arrays are joined with commas."""
    v = F.col(value)
    if isinstance(df.schema[value].dataType, T.ArrayType):
        v = F.array_join(v, ",")
    line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(sep), v.cast("string"))
    return df.orderBy(key).select(line.alias("value"))


def write_report(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", single_file: bool = False
) -> None:
    """Write the report under ``path``; an existing ``path`` is an error.

    The global sort range-partitions the rows, so part files are written in
    key order by many tasks.  ``single_file`` folds the sorted parts into one
    file and is meant for small reports only.
    """
    lines = report_lines(df, key, value, sep)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)
