"""Tests for the merge, filter, rank, join, clustering and search operators against brute-force references."""

import math
import random
import re
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.helpers import utc_ts, make_df, collect_sorted, writes
from wattweave.functions.timestamps import utc_date
from wattweave.operators import filters, ranks
from wattweave.operators.components import connected_components
from wattweave.operators.joins import lookup_join
from wattweave.operators.kmeans import kmeans
from wattweave.operators.nearest import find_nearest_neighbours
from wattweave.operators.points import (
    select_boundary_writes,
    first_written,
    last_written,
    merge_points,
)
from wattweave.schemas import METER, PLUG


def generate_unit_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(6, 8))[rng.integers(6, size=n_rows)] + rng.normal(
        scale=0.4, size=(n_rows, 8)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_df(vectors):
    return make_df("id bigint, vector array<double>", enumerate(vectors.tolist()))


def test_merge_points_keeps_latest_non_null_value_per_field():
    ts = utc_ts("10:00")
    writes_df = writes(
        METER, [(ts, 420, None, None), (ts, 400, 10.01, None), (ts, 410, None, None)]
    )
    assert collect_sorted(
        merge_points(writes_df.union(writes_df), METER), *METER.fields, "seq"
    ) == [(410, 10.01, None, 3)]


@pytest.mark.parametrize(
    "seqs", [range(900), range(2**45 - 450, 2**45 + 450), range(-(2**63), 2**63, 2**54)]
)
def test_boundary_writes_preserve_daily_first_and_last_values_for_any_seq(seqs):
    rng = random.Random(3)
    times = [
        utc_ts("1969-12-30 00:00") + timedelta(hours=5 * step) for step in range(25)
    ]
    rows = [
        (
            seq,
            1,
            rng.choice(times),
            *[rng.choice([None, rng.random()]) for _ in METER.fields],
        )
        for seq in seqs
    ]
    writes_df = make_df(METER.schema, [*rows, (-5, 2, utc_ts("10:00"), 1, None, None)])
    agg_exprs = [
        agg_func(counter)
        for counter in METER.counters
        for agg_func in (first_written, last_written)
    ]

    boundary_df = select_boundary_writes(
        writes_df, METER.keys, METER.counters, utc_date("ts"), with_last=True
    )
    actual, expected = (
        collect_sorted(df.groupBy("site_id", utc_date("ts")).agg(*agg_exprs))
        for df in (boundary_df, writes_df)
    )
    assert actual == expected and len(expected) == 7


def test_time_filter_bounds_are_exclusive():
    writes_df = writes(
        METER, [(utc_ts(f"10:0{minute}"), minute, None, None) for minute in range(4)]
    )
    assert collect_sorted(
        filters.filter_time_range(writes_df, utc_ts("10:00"), utc_ts("10:03")), "watt"
    ) == [(1,), (2,)]
    assert collect_sorted(
        filters.filter_lookback(writes_df, timedelta(minutes=2), utc_ts("10:04")),
        "watt",
    ) == [(3,)]


def test_tag_filters_are_case_sensitive_and_null_safe():
    writes_df = writes(
        PLUG,
        [(room, utc_ts("10:00"), 1, 1, 1) for room in ("balcony", "Balcony", None)],
    )
    assert collect_sorted(filters.filter_solar_plugs(writes_df), "seq") == [(1,)]
    assert collect_sorted(filters.filter_appliance_plugs(writes_df), "seq") == [
        (2,),
        (3,),
    ]
    assert collect_sorted(filters.filter_tags(writes_df, room=None), "seq") == [(3,)]


def test_nearest_rank_percentiles_and_median_are_exact():
    rng = random.Random(5)
    groups = {
        size: sorted(round(rng.gauss(0, 9)) ** 3 / 8 for _ in range(size))
        for size in range(1, 131)
    }
    df = make_df(
        "size int, x double",
        [(size, x) for size, values in groups.items() for x in [*values, None]],
    )
    percents = (10, 50, 90, 95)
    expected = [
        (size, *[values[-(-size * p // 100) - 1] for p in percents])
        for size, values in groups.items()
    ]

    ranked_groups = ranks.with_ranks(
        ranks.value_counts(df, ["size"], "x"), ["size"], "x"
    ).groupBy("size")
    assert (
        collect_sorted(
            ranked_groups.agg(*[ranks.ranked_percentile("x", p) for p in percents])
        )
        == expected
    )
    assert (
        collect_sorted(
            df.groupBy("size").agg(
                *[ranks.small_group_percentile("x", p) for p in percents]
            )
        )
        == expected
    )
    expected_medians = [
        (size, statistics.median(values)) for size, values in groups.items()
    ]
    assert (
        collect_sorted(ranked_groups.agg(ranks.ranked_median("x"))) == expected_medians
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_above_broadcast_threshold(how):
    facts_df = make_df(
        "seq int, key string",
        enumerate(["hot", "hot", "unknown", None] * 100 + ["cold"]),
    )
    lookup_df = make_df(
        "key string, value int", [("hot", 1), ("cold", None), ("unused", 3)]
    )
    joined_df = lookup_join(
        facts_df,
        lookup_df,
        "key",
        spread_by="seq",
        how=how,
        broadcast_bytes=10,
        rows_per_salt=30,
    )
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(lookup_df, "key", how)
    )
    assert re.search(
        r"SortMergeJoin \[key#\d+, _salt",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_connected_components_handles_long_chains():
    chain = list(range(10, 110))
    random.Random(2).shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), (3, 1), (1, 3), (2, 3), (7, 7)]
    expected = [(2, 1), (3, 1), *[(node, 10) for node in range(11, 110)]]
    assert (
        collect_sorted(connected_components(make_df("a bigint, b bigint", edges)))
        == expected
    )


def test_kmeans_converges_regardless_of_partitioning():
    vectors = generate_unit_vectors(200)
    assignments = collect_sorted(
        kmeans(make_vector_df(vectors), 4), "id", "cluster", "distance"
    )
    labels = np.array([cluster for _, cluster, _ in assignments])
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert [distance for *_, distance in assignments] == pytest.approx(
        distances.min(axis=1)
    )
    repartitioned_df = kmeans(
        make_vector_df(vectors).orderBy(desc("id")).repartition(7), 4
    )
    assert collect_sorted(repartitioned_df, "id", "cluster") == [
        row[:2] for row in assignments
    ]
    assert repartitioned_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("n_distinct", [1, 3, 4])
def test_kmeans_assigns_one_cluster_per_distinct_vector_up_to_k(n_distinct):
    cluster_sizes_df = (
        kmeans(make_vector_df(generate_unit_vectors(n_distinct).repeat(3, axis=0)), 4)
        .groupBy("cluster")
        .count()
    )
    assert collect_sorted(cluster_sizes_df, "count") == [(3,)] * n_distinct


@pytest.mark.parametrize(
    ("n_rows", "block_size"), [(1, 2000), (4, 2000), (40, 4), (3000, 100)]
)
def test_nearest_neighbours_meet_recall_target_on_random_vectors_with_duplicates(
    n_rows, block_size
):
    vectors = np.random.default_rng(1).normal(size=(n_rows, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::6] = vectors[0]
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -math.inf)
    n_peers = min(5, n_rows - 1)
    neighbours_df = find_nearest_neighbours(
        make_vector_df(vectors), 5, block_size=block_size
    )
    actual = collect_sorted(neighbours_df, "id", "rank", "peer_id", "score")
    assert [row[:2] for row in actual] == [
        (query_id, rank + 1) for query_id in range(n_rows) for rank in range(n_peers)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [scores[query_id, peer_id] for query_id, _, peer_id, _ in actual]
    )
    kth_best_scores = np.sort(scores)[:, -n_peers]
    assert sum(
        score >= kth_best_scores[query_id] - 1e-11 for query_id, _, _, score in actual
    ) >= 0.9 * len(actual)
