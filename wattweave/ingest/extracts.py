"""Parsing and validation of tab-separated meter extracts submitted by sites, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    isnull,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from wattweave.functions.numbers import parse_plain_decimal
from wattweave.functions.timestamps import parse_utc_timestamp
from wattweave.operators.columns import with_columns_once
from wattweave.operators.points import last_value
from wattweave.schemas import METER

_COLUMNS = ("time", *METER.fields)


def validate_lines(extract_files: DataFrame) -> DataFrame:
    """Return one row per data line with its timestamp, its fields and a ``reason`` if it is rejected.

    Columns are resolved by header name. ``line_no`` is one-based, and line 1 is the header.
    Lines are rebalanced across partitions before parsing, so one very large file does not cause a straggler task.
    """
    header = split(_strip_carriage_return(substring_index("file_text", "\n", 1)), "\t")
    files_with_header = extract_files.withColumn("_header", header).withColumns(
        {
            "_n_cells": size("_header"),
            **{
                f"_{name}_at": array_position("_header", name).cast("int") - 1
                for name in _COLUMNS
            },
        }
    )
    lines = (
        files_with_header.select(
            "*", posexplode(split("file_text", "\n")).alias("_index", "line_text")
        )
        .drop("file_text", "_header")
        .filter((col("_index") > 0) & ~col("line_text").isin("", "\r"))
        .hint("rebalance")
        .withColumn("line_text", _strip_carriage_return("line_text"))
        .withColumn("_cells", split("line_text", "\t"))
    )
    cells = {name: get("_cells", f"_{name}_at") for name in _COLUMNS}
    parsed_cols = {
        "ts": parse_utc_timestamp(cells["time"]),
        **{field: parse_plain_decimal(cells[field]) for field in METER.fields},
    }
    reason = when(size("_cells") != col("_n_cells"), "cell_count").when(
        isnull("ts"), "bad_time"
    )
    for field in METER.fields:
        reason = reason.when((cells[field] != "") & isnull(field), "bad_number")
    validated_lines = with_columns_once(
        lines.withColumns(parsed_cols), {"reason": reason, "line_no": col("_index") + 1}
    )
    return validated_lines.select(
        "file_id",
        "site_id",
        "written_at",
        "line_no",
        "line_text",
        *parsed_cols,
        "reason",
    )


def merge_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Merge valid lines into points, taking each field from the latest file and, within a file, the last line."""
    order_key = struct("written_at", "file_id", "line_no")
    latest_values = [
        last_value(field, order_key).alias(field) for field in METER.fields
    ]
    return (
        validated_lines.filter(isnull("reason"))
        .groupBy("site_id", "ts")
        .agg(*latest_values, count("*").alias("n_lines"))
    )


def _strip_carriage_return(line: Column | str) -> Column:
    return regexp_replace(line, r"\r\z", "")
