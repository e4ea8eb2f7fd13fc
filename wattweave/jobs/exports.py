"""Export of readings for external tools."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from wattweave.functions.timestamps import format_local_timestamp, format_utc_timestamp
from wattweave.operators.filters import filter_time_range
from wattweave.operators.points import merge_by_day, merge_points
from wattweave.operators.series import SeriesSpec, with_row_numbers
from wattweave.schemas import METER, Measurement
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.line_protocol import (
    BATCH_SIZE,
    BATCHES_PER_FILE,
    to_lines,
    write_batches,
)
from wattweave.sources.tsv import read_tsv, write_tsv


def export_meter_range(
    meter_writes: DataFrame,
    path: str,
    after: datetime,
    before: datetime,
    zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Export the points strictly between two timestamps as TSV to a new directory, sorted by site and time.

    Local times omit the UTC offset because spreadsheets cannot parse it. Returns the rows read back from ``path``.
    """
    points = merge_points(filter_time_range(meter_writes, after, before), METER)
    sorted_points = with_row_numbers(points, SeriesSpec(METER.keys), "row_no").orderBy(
        "site_id", "ts"
    )
    export_df = sorted_points.select(
        "site_id",
        format_utc_timestamp("ts").alias("utc_text"),
        format_local_timestamp("ts", zone).alias("local_text"),
        "row_no",
        *METER.fields,
    )
    write_tsv(export_df, path)
    return read_tsv(export_df.sparkSession, path, export_df.schema)


def export_lines(
    writes: Mapping[Measurement, DataFrame],
    path: str,
    batch_size: int = BATCH_SIZE,
    batches_per_file: int = BATCHES_PER_FILE,
    gzip: bool = False,
) -> None:
    """Export the measurements' points as line protocol batches. No directory is created if there are no points.

    Each series' lines for a day are contiguous and sorted by time, so ``gzip`` compresses them about 10:1.
    """
    non_null_writes = {
        measurement: df.dropna(how="all", subset=list(measurement.fields))
        for measurement, df in writes.items()
    }
    if all(df.isEmpty() for df in non_null_writes.values()):
        return
    points = {
        measurement: merge_by_day(df, measurement).sortWithinPartitions(
            *measurement.keys, "ts"
        )
        for measurement, df in non_null_writes.items()
    }
    lines = [to_lines(df, measurement) for measurement, df in points.items()]
    write_batches(
        reduce(DataFrame.union, lines), path, batch_size, batches_per_file, gzip
    )
