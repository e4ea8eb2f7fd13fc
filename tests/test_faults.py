"""Test linking sites by coincident outages against a brute-force pairwise comparison."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from tests.helpers import utc_ts, make_df, collect_sorted
from wattweave.plans.faults import MIN_DENSE_CELL_SIZE, link_sites


def run_link_sites(outages, min_dense_cell_size=MIN_DENSE_CELL_SIZE):
    """Run ``link_sites`` on one area's outages, given per site as (start, end) offsets in seconds."""
    rows = [
        (
            site,
            "north",
            *[utc_ts("00:00") + timedelta(seconds=offset_s) for offset_s in interval],
        )
        for site, intervals in outages.items()
        for interval in intervals
    ]
    outages_df = make_df(
        "site_id bigint, area string, start_ts timestamp, end_ts timestamp", rows
    )
    return collect_sorted(link_sites(outages_df, 600, min_dense_cell_size))


def brute_force_site_groups(outages):
    group_by_site = {site: site for site in outages}
    for site_a, site_b in combinations(outages, 2):
        if (
            sum(
                max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 600
                for a in outages[site_a]
                for b in outages[site_b]
            )
            >= 2
        ):
            min_group, max_group = sorted(
                (group_by_site[site_a], group_by_site[site_b])
            )
            group_by_site = {
                site: min_group if group == max_group else group
                for site, group in group_by_site.items()
            }
    return [(site, group) for site, group in group_by_site.items() if site != group]


@pytest.mark.parametrize("min_crowd", [1, MIN_DENSE_CELL_SIZE])
def test_link_sites_matches_brute_force_on_random_outages(min_crowd):
    rng = random.Random(4)
    outages = {
        site: [
            (
                event * 20_000 + rng.randrange(0, 3000, 100),
                event * 20_000 + 5000 + rng.randrange(0, 3000, 100),
            )
            for event in rng.sample(range(7), rng.randrange(1, 5))
        ]
        for site in range(250)
    }
    # A single outage that matches two outages at another site is enough to link the sites.
    outages |= {
        250: [(900_600, 901_600)],
        251: [(900_000, 901_001), (901_001, 902_100)],
    }
    expected = brute_force_site_groups(outages)
    assert (251, 250) in expected and len({group for _, group in expected}) > 5
    assert run_link_sites(outages, min_crowd) == expected


def test_large_area_blackouts_avoid_pairwise_comparison():
    """A full pairwise comparison of this input would take billions of operations."""
    rng, n_sites = random.Random(6), 40_000

    def make_jittered_outage(start_s):
        return start_s + rng.randrange(-60, 60), start_s + 3600 + rng.randrange(-60, 60)

    two_shared_outages = {
        site: [make_jittered_outage(6000), make_jittered_outage(60_000)]
        for site in range(n_sites)
    }
    one_shared_outage = {
        site: [make_jittered_outage(120_000), make_jittered_outage(site * 5000)]
        for site in range(n_sites, 2 * n_sites)
    }
    assert run_link_sites(two_shared_outages | one_shared_outage) == [
        (site, 0) for site in range(1, n_sites)
    ]
