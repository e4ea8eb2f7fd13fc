"""Disk and memory usage tests for full-table jobs."""

import gzip

import pytest

from tests import costs
from tests.helpers import utc_ts, list_part_files, collect_sorted, writes
from wattweave.queries import storage
from wattweave.schemas import METER, PLUG
from wattweave.sources.point_table import PointTable

N_ROWS = 20_000


@pytest.fixture(scope="module")
def steady_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("steady")
    for measurement in (METER, PLUG):
        costs.generate_regular_readings(spark, measurement, N_ROWS).write.parquet(
            f"{data_dir}/{measurement.name}_readings.parquet"
        )
    return str(data_dir)


def get_data_size_bytes(directory):
    return sum(file.stat().st_size for file in list_part_files(directory))


def test_line_protocol_export_is_compressed_and_batched(
    spark, steady_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "new_folder", lambda _, name: f"{tmp_path}/{name}")
    lines = [
        line
        for (line,) in collect_sorted(storage.export_line_protocol(spark, steady_dir))
    ]
    assert (
        len(lines) == 2 * N_ROWS
        and get_data_size_bytes(tmp_path) < sum(map(len, lines)) / 5
    )
    file_contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in list_part_files(tmp_path)
    ]
    batches = [
        batch.splitlines()
        for content in file_contents
        for batch in content.split("\n\n")
    ]
    assert (
        sorted(line for batch in batches for line in batch) == lines
        and max(map(len, batches)) == 1000
    )


def test_log_compaction_and_read_back_use_one_shuffle(spark, steady_dir):
    with costs.recorded_stages(spark) as stages:
        assert (
            storage.compact_meter_store(spark, steady_dir).toArrow().num_rows == N_ROWS
        )
    assert costs.count_shuffled_rows(stages) < 1.1 * N_ROWS


def test_overlapping_compacted_loads_are_merged(spark, tmp_path):
    table = PointTable(spark, str(tmp_path), METER)
    table.load_compacted(writes(METER, [(utc_ts("10:00"), 7, None, None)], first_seq=5))
    table.load_compacted(writes(METER, [(utc_ts("10:00"), 1, 2, None)]))
    assert collect_sorted(table.points()) == [(1, utc_ts("10:00"), 7, 2, None, 5)]
