"""File writers that round-trip through the readers in :mod:`shelfline.sources.files`."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Timestamps are written to the microsecond so they read back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> str:
    """CSV with '""' quote escapes, white space kept, null as an empty unquoted field
    and '' as a quoted empty field."""
    (
        df.write.mode(mode)
        .options(
            header=header,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampFormat=TIMESTAMP_FORMAT,
        )
        .csv(path)
    )
    return path


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One JSON object per row; null attributes are left out."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> str:
    """One line per row from a single string column."""
    df.select(column).write.mode(mode).text(path)
    return path


def write_text_files_by(df: DataFrame, name_col: str, order_col: str, text_col: str, path: str) -> str:
    """One text file per distinct ``name_col`` holding its rows in ``order_col`` order.

    Rows are hash-partitioned on the name and sorted within each task, so every
    name lands in exactly one task and one file (``{path}/{name_col}=<name>/``).
    """
    (
        df.select(name_col, order_col, text_col)
        .repartition(name_col)
        .sortWithinPartitions(name_col, order_col)
        .select(name_col, text_col)
        .write.partitionBy(name_col)
        .text(path)
    )
    return path
