"""Filters by time, tag and topic. Apply them to writes before merging, so that they are pushed down to the scan."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from wattweave.functions.timestamps import to_utc, timestamp_lit
from wattweave.functions.topics import topic_matches
from wattweave.settings import SOLAR_ROOM


def filter_time_range(
    df: DataFrame, after: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Keep rows whose ``ts`` is strictly between ``after`` and ``before``; either bound is optional."""
    if after is not None:
        df = df.filter(col("ts") > timestamp_lit(after))
    if before is not None:
        df = df.filter(col("ts") < timestamp_lit(before))
    return df


def filter_lookback(
    df: DataFrame, duration: timedelta, run_time: datetime
) -> DataFrame:
    """Keep rows whose ``ts`` is strictly after ``run_time - duration``."""
    return filter_time_range(df, after=to_utc(run_time) - duration)


def filter_tags(df: DataFrame, **tags: str | None) -> DataFrame:
    """Keep rows whose tags exactly match the given values; ``None`` matches a null tag."""
    for name, value in tags.items():
        df = df.filter(isnull(name) if value is None else col(name) == value)
    return df


def filter_solar_plugs(df: DataFrame, room: str = SOLAR_ROOM) -> DataFrame:
    """Keep rows from plugs that measure solar production, and drop the ``room`` column."""
    return filter_tags(df, room=room).drop("room")


def filter_appliance_plugs(df: DataFrame, solar_room: str = SOLAR_ROOM) -> DataFrame:
    """Keep rows from plugs that measure consumption, including those with a null ``room``."""
    return df.filter(~col("room").eqNullSafe(solar_room))


def filter_topics(messages: DataFrame, topic_filters: Iterable[str]) -> DataFrame:
    """Keep messages that match any subscription topic filter; overlapping filters do not produce duplicates."""
    return messages.filter(
        reduce(
            or_,
            (topic_matches("topic", topic_filter) for topic_filter in topic_filters),
            lit(False),
        )
    )
