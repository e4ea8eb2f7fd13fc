"""Helpers for building small test DataFrames and collecting results as plain tuples."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattweave.schemas import TABLE_SCHEMAS, Measurement


def utc_ts(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-06-10 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-06-10 {text}"
    ).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def writes(
    measurement: Measurement, rows, site_id: int = 1, first_seq: int = 1
) -> DataFrame:
    """Create a DataFrame of one site's writes from rows of tags, timestamp and fields, assigning ``seq`` in order."""
    return make_df(
        measurement.schema,
        [(seq, site_id, *row) for seq, row in enumerate(rows, first_seq)],
    )


def write_table(path: Path, table: str, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], rows), path)
    return str(path)


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first, optionally selecting only ``columns``."""
    return arrow_to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def arrow_to_sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(_column_to_pylist(column) for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(schema: str, values, expression) -> list:
    """Evaluate an expression on each value of a single-column schema and return the results in input order."""
    indexed_df = make_df(f"position int, {schema}", enumerate(values))
    return [
        result
        for _, result in collect_sorted(
            indexed_df.repartition(2), "position", expression
        )
    ]


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def _column_to_pylist(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()
