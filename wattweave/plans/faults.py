"""Find groups of sites with repeated simultaneous outages, which suggest a shared feeder or network link.

Two outages *coincide* if their start and end times are both within a tolerance. Two sites in the same area
are *linked* if at least two pairs of their outages coincide. In a blackout every site coincides with every
other, so three optimisations avoid a quadratic self-join without changing the result:

- Outages are bucketed by start and end time into grid cells small enough that all outages in a cell coincide.
  Sites that share their two densest cells are linked without comparison, and one becomes their representative.
- Sites already known to be in the same group are not compared. Representatives are compared first, which
  usually leaves very few pairs for the second pass.
- The outage in a site's densest cell is excluded from candidate generation, since a link needs a second match anyway.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from wattweave.functions.timestamps import seconds_between, time_bucket_index
from wattweave.operators.components import connected_components
from wattweave.plans.quality import detect_outages
from wattweave.sources.workspace import materialise, stage_as_table

# Cells with fewer outages than this produce too few pairs to justify an extra pass over representatives.
MIN_DENSE_CELL_SIZE = 20

_CELL_KEYS = ["area", "start_cell", "end_cell"]
_OTHER_SIDE_COLUMNS = {
    name: f"other_{name}" for name in ("site_id", "start_ts", "end_ts", "group_id")
}


def find_fault_groups(
    meter_writes: DataFrame, sites: DataFrame, tolerance_s: int = 600
) -> DataFrame:
    """Return every site with the ID (smallest site ID) and size of its connected component of linked sites."""
    outages_with_area = detect_outages(meter_writes).join(
        sites.filter(isnotnull("area")), "site_id"
    )
    site_groups = _with_group_id(
        meter_writes.select("site_id").distinct(),
        link_sites(outages_with_area, tolerance_s),
    )
    group_sizes = site_groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return site_groups.join(group_sizes, "group_id").select(
        "site_id", "group_id", "group_size"
    )


def link_sites(
    outages_with_area: DataFrame,
    tolerance_s: int,
    min_cell_size: int = MIN_DENSE_CELL_SIZE,
) -> DataFrame:
    """Return the ``connected_components`` of linked sites, given outages with an ``area`` column."""
    bucketed_outages = _assign_grid_cells(outages_with_area, tolerance_s)
    components = stage_as_table(
        _group_by_densest_cells(bucketed_outages.filter(col("crowd") >= min_cell_size))
    )
    if not components.isEmpty():
        representative_outages = _with_group_id(bucketed_outages, components).filter(
            col("site_id") == col("group_id")
        )
        components = connected_components(
            components.union(
                _find_cross_group_links(representative_outages, tolerance_s)
            )
        )
    return connected_components(
        components.union(
            _find_cross_group_links(
                _with_group_id(bucketed_outages, components), tolerance_s
            )
        )
    )


def _assign_grid_cells(outages_with_area: DataFrame, tolerance_s: int) -> DataFrame:
    """Add each outage's grid cell, the cell's size (``crowd``) and its rank within the site (``crowd_rank``, 1 = densest)."""
    cell_columns = {
        "start_cell": time_bucket_index("start_ts", tolerance_s),
        "end_cell": time_bucket_index("end_ts", tolerance_s),
    }
    bucketed_outages = materialise(
        outages_with_area.select("site_id", "area", "start_ts", "end_ts").withColumns(
            cell_columns
        )
    )
    cell_sizes = bucketed_outages.groupBy(*_CELL_KEYS).agg(count("*").alias("crowd"))
    density_window = Window.partitionBy("site_id").orderBy(desc("crowd"), "start_ts")
    return stage_as_table(
        bucketed_outages.join(cell_sizes, _CELL_KEYS).withColumn(
            "crowd_rank", row_number().over(density_window)
        )
    )


def _group_by_densest_cells(bucketed_outages: DataFrame) -> DataFrame:
    """Map each site (``node``) to the smallest site ID (``root``) with the same two densest cells, omitting self-loops."""
    signatures = (
        bucketed_outages.filter(col("crowd_rank") <= 2)
        .groupBy(col("site_id").alias("node"))
        .agg(sort_array(collect_list(struct(*_CELL_KEYS))).alias("cells"))
        .filter(size("cells") == 2)
    )
    representatives = signatures.groupBy("cells").agg(F.min("node").alias("root"))
    return (
        signatures.join(representatives, "cells")
        .select("node", "root")
        .filter(col("node") != col("root"))
    )


def _with_group_id(df: DataFrame, components: DataFrame) -> DataFrame:
    with_root = df.join(
        components.withColumnRenamed("node", "site_id"), "site_id", "left"
    )
    return with_root.withColumn("group_id", coalesce("root", "site_id")).drop("root")


def _find_cross_group_links(grouped_outages: DataFrame, tolerance_s: int) -> DataFrame:
    """Return the pairs of linked sites whose ``group_id`` differs."""
    other_outages = grouped_outages.drop("crowd_rank").withColumnsRenamed(
        _OTHER_SIDE_COLUMNS
    )
    is_coincident = _within_tolerance("start_ts", tolerance_s) & _within_tolerance(
        "end_ts", tolerance_s
    )
    pair_keys = ["site_id", "other_site_id"]

    probes = _explode_adjacent_cells(grouped_outages.filter(col("crowd_rank") > 1))
    group_pairs = (
        probes.select(*_CELL_KEYS, "group_id")
        .distinct()
        .join(
            other_outages.select(*_CELL_KEYS, "other_group_id").distinct(), _CELL_KEYS
        )
        .filter(col("group_id") != col("other_group_id"))
    )
    matches = (
        probes.join(group_pairs, [*_CELL_KEYS, "group_id"])
        .join(other_outages, [*_CELL_KEYS, "other_group_id"])
        .filter(is_coincident)
    )
    candidate_pairs = matches.groupBy(*pair_keys).agg(count("*").alias("n_hits"))

    densest_cell_probes = _explode_adjacent_cells(
        candidate_pairs.join(grouped_outages.filter(col("crowd_rank") == 1), "site_id")
    )
    return (
        densest_cell_probes.join(other_outages, [*_CELL_KEYS, "other_site_id"], "left")
        .groupBy(*pair_keys)
        .agg((F.max("n_hits") + count_if(is_coincident)).alias("n_pairs"))
        .filter(col("n_pairs") >= 2)
        .select(*pair_keys)
    )


def _within_tolerance(ts_col: str, tolerance_s: int) -> Column:
    return F.abs(seconds_between(ts_col, _OTHER_SIDE_COLUMNS[ts_col])) <= tolerance_s


def _explode_adjacent_cells(bucketed_outages: DataFrame) -> DataFrame:
    """Replicate each outage across its own grid cell and the eight adjacent cells."""
    for cell_col in ("start_cell", "end_cell"):
        bucketed_outages = bucketed_outages.withColumn(
            cell_col, explode(sequence(col(cell_col) - 1, col(cell_col) + 1))
        )
    return bucketed_outages
