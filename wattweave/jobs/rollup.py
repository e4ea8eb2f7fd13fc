"""Incremental hourly meter rollup. Each refresh updates only the parts affected by new writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattweave.functions.timestamps import SECONDS_PER_HOUR
from wattweave.sources import files
from wattweave.streaming.views import MeterRollup


class HourlyRollup:
    """Hourly rollup stored at ``path``. Uses ``seq`` as a high-water mark, so writes must arrive in ``seq`` order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._view = MeterRollup(spark, path, SECONDS_PER_HOUR, "hour_ts")
        self._marks = f"{path}/applied"

    def applied_up_to(self) -> int | None:
        """Return the highest committed ``seq``, or None if nothing has been applied."""
        return max(map(int, files.list_names(self._spark, self._marks)), default=None)

    def refresh(self, meter_writes: DataFrame, n_batches: int = 1) -> None:
        """Apply new writes. A large backlog can be split into batches, so an interruption loses only one batch's work."""
        seq = col("seq")
        high_water_mark = self.applied_up_to()
        backlog = (
            meter_writes
            if high_water_mark is None
            else meter_writes.filter(seq > high_water_mark)
        )
        start_seq, end_seq = backlog.agg(F.min(seq), F.max(seq)).first()
        if start_seq is None:
            return
        batch_ends = sorted(
            {
                start_seq + (end_seq - start_seq) * i // n_batches
                for i in range(1, n_batches + 1)
            }
        )
        for batch_end in batch_ends:
            self._view.apply(
                backlog.filter(seq.between(start_seq, batch_end)), revision=batch_end
            )
            files.write_text(self._spark, f"{self._marks}/{batch_end}", "")
            start_seq = batch_end + 1

    def read(self) -> DataFrame:
        """Read the current rollup."""
        return self._view.read()

    def compact(self) -> None:
        """Merge files and drop superseded rows for the days that changed since the last compaction."""
        self._view.compact()
