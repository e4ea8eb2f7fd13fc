"""Test the corpus queries against their reference SQL, through the CLI, and under executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal
from tests.helpers import make_arrow_table, collect_sorted
from tests.test_executor_loss import simulate_executor_loss
from wattweave.llm import definitions, queries
from wattweave.llm.__main__ import main


def run_sql(sql, table, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def test_url_verdicts_cli_output_matches_reference_sql(sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, f"{tmp_path}/out"])
    actual = pq.read_table(tmp_path / "out")
    assert set(actual["verdict"].to_pylist()) == {"allow", "block"}
    assert_tables_equal(
        actual, run_sql(definitions.URL_VERDICTS_SQL, "pages", sample_dir)
    )


def test_embedding_components_match_reference_sql(spark, tmp_path):
    vectors = [
        *np.random.default_rng(1).normal(size=(400, 7)).tolist(),
        None,
        [0.0] * 7,
        [1.0] * 6 + [None],
    ]
    embeddings = make_arrow_table(
        "vec_id long, embedding array<float>", enumerate(vectors + vectors[::10])
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    actual = queries.embedding_components(spark, str(tmp_path)).toArrow()
    assert_tables_equal(
        actual, run_sql(definitions.EMBEDDING_COMPONENTS_SQL, "embeddings", tmp_path)
    )


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passage_cuts, queries.near_duplicate_classes, queries.source_mix],
)
def test_results_are_unchanged_after_executor_loss(spark, sample_dir, query):
    tracker = spark.sparkContext.statusTracker()
    disrupted_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_sorted(query(spark, sample_dir)))
        while len(disrupted_job_ids) < 3 and not wait([future], timeout=0.01).done:
            jobs = filter(None, map(tracker.getJobInfo, tracker.getActiveJobsIds()))
            if (
                shuffle_job_ids := {job.jobId for job in jobs if len(job.stageIds) > 1}
                - disrupted_job_ids
            ):
                simulate_executor_loss(spark)
                disrupted_job_ids |= shuffle_job_ids
    assert disrupted_job_ids and future.result() == collect_sorted(
        query(spark, sample_dir)
    )
