"""Generate a small synthetic fleet dataset with frequent data quality issues.

The readings span the autumn DST transition. They include gaps of minutes to days, overwrites, duplicates,
nulls, counter resets and frozen values; some sites have no meter, plug or counter.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc_ts, write_table

START = utc_ts("2024-10-22 20:00")
END = utc_ts("2024-10-30 12:00")
BLACKOUTS = [
    (utc_ts("2024-10-24 23:10"), utc_ts("2024-10-25 01:20")),
    (utc_ts("2024-10-28 09:00"), utc_ts("2024-10-28 10:30")),
]

# Columns to inject nulls into, for each table copied from the sample dataset.
_NULLABLE_COLUMNS = {
    "messages": ["payload"],
    "point_writes": ["measurement", "tag_set", "field_set", "ts"],
    "register_readings": ["raw_value"],
}


def write(output_dir: Path, sample_dir: str) -> None:
    """Write synthetic readings and sites, and copy the other tables from ``sample_dir``, adding nulls and duplicates to some."""
    rng = random.Random(7)
    meter_rows, plug_rows = [], []
    for site_id in range(1, 8):
        for ts, watt, kwh_in, kwh_out in _generate_series(
            rng, START, END, patchy=site_id > 4
        ):
            meter_rows.append(
                (site_id, ts, watt, kwh_in, None if site_id == 5 else kwh_out)
            )
    meter_rows += [
        (8, ts, *values)
        for ts, *values in _generate_series(
            rng, START, utc_ts("2024-10-24 03:00"), patchy=False
        )
    ]
    meter_rows += [
        (10, utc_ts("2024-10-29 12:00"), 5.0, 1.0, 1.0),
        (11, utc_ts("2024-10-30 01:00"), None, None, None),
    ]

    plug_specs = [(site_id, "balcony", START) for site_id in (1, 2, 3, 5, 6, 9)]
    plug_specs += [
        (8, "balcony", utc_ts("2024-10-28 05:00")),
        (1, None, START),
        (1, "", START),
        (4, "a,b= \\\n", START),
    ]
    for site_id, room, start in plug_specs:
        for ts, watt, kwh, _ in _generate_series(rng, start, END, patchy=site_id > 3):
            plug_rows.append(
                (site_id, room, ts, abs(watt), abs(watt) // 2, round(kwh, 3))
            )

    write_table(
        output_dir / "meter_readings.parquet",
        "meter_readings",
        _to_write_log(rng, meter_rows),
    )
    write_table(
        output_dir / "plug_readings.parquet",
        "plug_readings",
        _to_write_log(rng, plug_rows),
    )
    sites = [(site_id, "north", 400.0 + site_id) for site_id in (1, 2, 3, 4, 5)]
    sites += [
        (6, "north", float("nan")),
        (8, None, 600.0),
        (9, "south", None),
        (99, "south", 0.0),
    ]
    write_table(output_dir / "sites.parquet", "sites", sites)

    for name in (
        *_NULLABLE_COLUMNS,
        "devices",
        "register_map",
        "extract_files",
        "subscriptions",
    ):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _NULLABLE_COLUMNS:
            rows = [_inject_nulls(row, _NULLABLE_COLUMNS[name]) for row in rows]
            rows += rng.sample(rows, len(rows) // 5)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _inject_nulls(row: dict, columns: list[str]) -> dict:
    """Randomly set ``columns`` to null, seeding by ``seq`` so that duplicate rows stay identical."""
    rng = random.Random(row["seq"])
    return row | {column: None for column in columns if rng.random() < 0.05}


def _generate_series(rng: random.Random, ts, end, patchy: bool):
    watt = 100.0
    kwh_in = 500.0
    kwh_out = 50.0
    frozen_steps_left = 0
    while ts < end:
        if not any(start < ts < stop for start, stop in BLACKOUTS):
            yield ts, watt, round(kwh_in, 4), round(kwh_out, 4)
        step_s = rng.choice([10, 25, 60 - ts.second, 300, 600, 840])
        if patchy and rng.random() < 0.04:
            step_s = rng.choice([900, 901, 4000, 30_000, 150_000])
        ts += timedelta(seconds=step_s)
        frozen_steps_left = (
            20 if rng.random() < 0.003 else max(frozen_steps_left - 1, 0)
        )
        if not frozen_steps_left:
            watt = (
                rng.choice([-400.5, -20.0, 0.0, 8.3, 150.25, 2600.0])
                if rng.random() < 0.25
                else watt
            )
            kwh_in = (
                0.0 if rng.random() < 0.002 else kwh_in + max(watt, 0) * step_s / 3.6e6
            )
            kwh_out += max(-watt, 0) * step_s / 3.6e6


def _to_write_log(rng: random.Random, points: list[tuple]) -> list[tuple]:
    """Build a shuffled write log with duplicate rows, and with nulls and overwrites in the last three columns."""
    overwrites = [
        (*point[:-3], *[rng.choice([value, 0.0]) for value in point[-3:]])
        for point in points[::40]
    ]
    log = [
        (*row[:-3], *[None if rng.random() < 0.12 else value for value in row[-3:]])
        for row in points + overwrites
    ]
    rng.shuffle(log)
    sequenced_rows = [(seq * 3, *row) for seq, row in enumerate(log)]
    return sequenced_rows + sequenced_rows[::15]
