"""Time-slot aggregates that are updated on late-arriving readings and corrections.

A correction overwrites a value, so it cannot be applied to a running mean. Instead, these views
recompute the slots affected by a batch from the stored writes of only those slots.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
)

from wattweave.functions.energy import household_load_watts, self_consumption
from wattweave.functions.timestamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    add_seconds,
    day_start,
    floor_time,
    local_day,
)
from wattweave.operators.grid import resample, next_day_value
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import (
    select_boundary_writes,
    deduplicate_writes,
    get_field_points,
    first_written,
    last_written,
    merge_by_day,
    merge_points,
)
from wattweave.plans.usage import compute_meter_rollup
from wattweave.schemas import METER, Measurement
from wattweave.session import run_concurrently
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.tables import LogTable, UpsertTable
from wattweave.streaming.base import LiveTable, cached


class SlotView(LiveTable):
    """Materialised view with one row per site and slot, computed from the site's writes in ``span`` slots starting there."""

    span = 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: Measurement,
        step: int,
        slot_col: str,
        columns: str,
    ) -> None:
        super().__init__(path)
        self.source = source
        self.step = step
        self.label = slot_col
        self.writes = LogTable(
            spark, f"{path}/writes", source.schema, "ts", key="site_id"
        )
        self.table = UpsertTable(
            spark,
            f"{path}/table",
            f"site_id bigint, {columns}",
            ["site_id", slot_col],
            slot_col,
        )

    @abstractmethod
    def summarise(self, writes: DataFrame) -> DataFrame:
        """Aggregate ``writes`` into the view's rows."""

    def slot(self, offset: Column | int = 0) -> Column:
        """Return each write's slot, shifted forward by ``offset`` slots."""
        return add_seconds(floor_time("ts", self.step), offset * self.step)

    def start_of(self, slot: Column) -> Column:
        """Return the start timestamp of ``slot``."""
        return slot

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.source.columns)

    def apply(self, batch: DataFrame, revision: int) -> None:
        time_range = (
            self.start_of(self.slot(1 - self.span)),
            self.start_of(self.slot(self.span)),
        )
        stored_writes = (
            self.writes.read_around(batch, *time_range) if self.writes.days() else None
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self._revise(batch, stored_writes, revision),
            lambda: self.writes.append(batch),
        )

    def read(self) -> DataFrame:
        return self.table.read_by_day()

    def compact(self) -> None:
        self.writes.compact(lambda writes: deduplicate_writes(writes, self.source))
        self.table.compact()

    def _revise(
        self, batch: DataFrame, stored_writes: DataFrame | None, revision: int
    ) -> None:
        """Recompute the rows affected by ``batch``. After a restart, ``stored_writes`` may already contain the batch."""
        if stored_writes is None:
            self.table.upsert(self.summarise(batch), revision)
            return
        keys = self.table.keys
        columns = self.source.columns
        affected_slots = self._slots_around(batch, 0)
        required_slots = self._slots_around(batch, self.span - 1)
        history = lookup_join(
            stored_writes.withColumn(self.label, self.slot()),
            required_slots,
            *keys,
            spread_by="seq",
            how="left_semi",
        )
        updated_rows = self.summarise(
            history.select(*columns).union(batch.select(*columns))
        )
        table_log = self.table.log
        slot = col(self.label)
        slot_ts = day_start(slot, "UTC") if self.step == SECONDS_PER_DAY else slot
        stored_rows = self.table.read(
            table_log.read_around(affected_slots, slot_ts, add_seconds(slot_ts, 1)),
            before=revision,
        )
        self.table.replace(
            *(
                df.join(affected_slots, keys, "left_semi")
                for df in (stored_rows, updated_rows)
            ),
            revision,
        )

    def _slots_around(self, batch: DataFrame, lookahead: int) -> DataFrame:
        """Return the distinct site slots from the earliest one each write affects to ``lookahead`` slots after the write."""
        with_offsets = batch.withColumn(
            "offset", explode(lit(list(range(1 - self.span, lookahead + 1))))
        )
        return with_offsets.select(
            "site_id", self.slot(col("offset")).alias(self.label)
        ).distinct()


class MeterRollup(SlotView):
    """Point count, power statistics and closing counter values per site and non-empty slot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step: int = SECONDS_PER_MINUTE,
        slot_col: str = "minute_ts",
    ) -> None:
        columns = (
            f"{slot_col} timestamp, n_points bigint, mean_w double, min_w double, max_w double, "
            "kwh_total_in double, kwh_total_out double"
        )
        super().__init__(spark, path, METER, step, slot_col, columns)

    def summarise(self, writes: DataFrame) -> DataFrame:
        def roll_up(df: DataFrame, daily_measurement: Measurement) -> DataFrame:
            return compute_meter_rollup(
                merge_points(df, daily_measurement),
                self.step,
                self.label,
                daily_measurement.keys,
            )

        return merge_by_day(writes, METER, roll_up, self.slot())


class LiveBalance(SlotView):
    """Load and self-consumption for the minutes in which both the meter and the solar plug have reported.

    The input is the union of both streams, built with ``combine``. Either stream may lag the other by any amount.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        source = Measurement(
            "power", tags=(), gauges=("watt", "watt_last"), counters=()
        )
        columns = "minute_ts timestamp, meter_w double, pv_w double, load_w double, saving_w double"
        super().__init__(spark, path, source, SECONDS_PER_MINUTE, "minute_ts", columns)

    @staticmethod
    def combine(meter_writes: DataFrame, solar_writes: DataFrame) -> DataFrame:
        """Union both streams. Each field comes from only one of them, so their ``seq`` values never conflict."""
        return meter_writes.unionByName(solar_writes, allowMissingColumns=True)

    def summarise(self, writes: DataFrame) -> DataFrame:
        aggregations = (avg("watt").alias("meter_w"), avg("watt_last").alias("pv_w"))

        def compute_slot_means(
            df: DataFrame, daily_measurement: Measurement
        ) -> DataFrame:
            return resample(
                merge_points(df, daily_measurement),
                daily_measurement.keys,
                self.step,
                self.label,
                *aggregations,
            )

        return (
            merge_by_day(writes, self.source, compute_slot_means, self.slot())
            .dropna()
            .withColumn("load_w", household_load_watts(col("meter_w"), col("pv_w")))
            .withColumn("saving_w", self_consumption("load_w", "pv_w"))
        )


class HighLoadAlerts(SlotView):
    """Alerts for 15-minute windows, sliding every 5 minutes, with high mean import. A correction can retract an alert."""

    span = 3

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold_w: float = 2000,
        min_points: int = 3,
    ) -> None:
        source = Measurement("power", tags=(), gauges=("watt",), counters=())
        columns = "window_start timestamp, n_points bigint, mean_w double, max_w double"
        super().__init__(
            spark, path, source, 5 * SECONDS_PER_MINUTE, "window_start", columns
        )
        self.limit_w = threshold_w
        self.min_points = min_points

    def summarise(self, writes: DataFrame) -> DataFrame:
        aggregations = (
            count("*").alias("n_points"),
            F.sum("watt").alias("sum_w"),
            F.max("watt").alias("max_w"),
        )
        n_points = F.sum("n_points")

        def pre_aggregate(df: DataFrame, daily_measurement: Measurement) -> DataFrame:
            return resample(
                get_field_points(df, daily_measurement, "watt"),
                daily_measurement.keys,
                self.step,
                "ts",
                *aggregations,
            )

        return (
            merge_by_day(writes, self.source, pre_aggregate, self.slot())
            .withColumn("offset", explode(lit(list(range(1 - self.span, 1)))))
            .groupBy("site_id", self.slot(col("offset")).alias(self.label))
            .agg(
                n_points.alias("n_points"),
                (F.sum("sum_w") / n_points).alias("mean_w"),
                F.max("max_w").alias("max_w"),
            )
            .filter(
                (col("n_points") >= self.min_points) & (col("mean_w") > self.limit_w)
            )
        )


class DailyImport(SlotView):
    """Running energy import per site and local day. The next day's first reading closes the day."""

    span = 2

    def __init__(
        self, spark: SparkSession, path: str, zone: str = LOCAL_TIME_ZONE
    ) -> None:
        source = Measurement("import", tags=(), gauges=(), counters=("kwh_total_in",))
        columns = "local_day date, kwh_opening double, kwh_in double, is_closed boolean"
        super().__init__(spark, path, source, SECONDS_PER_DAY, "local_day", columns)
        self.zone = zone

    def slot(self, offset: Column | int = 0) -> Column:
        return date_add(local_day("ts", self.zone), offset)

    def start_of(self, slot: Column) -> Column:
        return day_start(slot, self.zone)

    def apply(self, batch: DataFrame, revision: int) -> None:
        """Apply and store only each day's first and last reading, since no others can affect the result."""
        readings = batch.filter(isnotnull("kwh_total_in"))
        with cached(
            select_boundary_writes(
                readings,
                self.source.keys,
                self.source.fields,
                self.slot(),
                with_last=True,
            )
        ) as boundary_writes:
            super().apply(boundary_writes, revision)

    def summarise(self, writes: DataFrame) -> DataFrame:
        daily_counters = writes.groupBy("site_id", self.slot().alias(self.label)).agg(
            first_written("kwh_total_in").alias("kwh_opening"),
            last_written("kwh_total_in").alias("kwh_latest"),
        )
        next_opening = next_day_value("kwh_opening", ["site_id"])
        return daily_counters.withColumns(
            {
                "kwh_in": coalesce(next_opening, "kwh_latest") - col("kwh_opening"),
                "is_closed": isnotnull(next_opening),
            }
        )
