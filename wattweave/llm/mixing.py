"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

All documents in a source have the same fractional expected copy count. Pivotal sampling takes two documents at a
time and moves size-weighted probability mass between them until one has an integer count. The direction is random
and preserves both expectations (Deville and Tillé, Biometrika 1998). The other document moves on to the next
pair. Each node of a tree reduction rounds a bounded number of documents and passes the unresolved one to its parent,
so a source of any size ends with a single unresolved document. The sampled word count is therefore within half a
document of the source's target, a bound that independent sampling would not give.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wattweave.llm.groups import BROADCAST_THRESHOLD_BYTES, materialize
from wattweave.operators.joins import lookup_join
from wattweave.operators.series import (
    SeriesSpec,
    with_balanced_chunks,
    with_row_numbers,
    with_running_totals,
)

FAN_IN = 256

# Fractional word counts use fixed-point integers, so moving mass between documents adds no rounding error.
_UNITS_PER_WORD = 2**20
_ROUNDING_STATE_SCHEMA = (
    "struct<open: struct<room: long, unit: long, mass: long>, full: array<long>>"
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mixture(
    doc_sizes: DataFrame,
    weights: Sequence[float] | DataFrame = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``size``.

    The result adds each row's ``copies`` and sampled words (``taken``), and its source's ``source_size`` and
    ``target``. A budget of ``total_share`` times the total size is split across sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. ``weights`` is either a DataFrame
    of ``source`` and ``weight``, where missing sources get weight 0, or a sequence that is cycled over the sources in
    code point order. Null is treated as its own source and sorts last.

    Null and negative sizes are treated as 0, and those rows get no copies. Rows that match on all three columns get
    the same copy count. Random draws are hashes of those columns and ``seed``, so results are deterministic across
    reruns and task retries. Other columns are ignored.
    """
    size = greatest(col("size").cast("long"), lit(0))
    rows = materialize(doc_sizes.select("doc_id", "source", size.alias("size")))
    rows = rows.withColumns(
        {"source_key": _source_key(), "unit": xxhash64("doc_id", "size", lit(seed))}
    )
    totals = rows.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_open")
    )
    sources = _with_targets(_with_weights(totals, weights), total_share, max_copies)
    rows = lookup_join(
        rows,
        sources,
        "source_key",
        spread_by="unit",
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
    )

    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    capacity = col("size") * _UNITS_PER_WORD
    units = rows.groupBy("source_key", "unit", "n_open").agg(
        F.sum(capacity).alias("room"),
        F.sum(F.round(capacity * (sampling_rate % 1)).cast("long")).alias("mass"),
    )
    rounded_up = _select_rounded_up_units(
        units.filter(col("mass") > 0), fan_in
    ).withColumn("extra", lit(1))
    copies = when(
        col("size") > 0, floor(sampling_rate) + zeroifnull("extra")
    ).otherwise(0)
    plan_columns = {"taken": copies * col("size"), "copies": copies}
    plan = rows.join(rounded_up, ["source_key", "unit"], "left").withColumns(
        plan_columns
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", *plan_columns, "source"
    )


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """Repeat each row, unchanged, by its ``plan_mixture`` copy count, using the word count of ``text`` as its size."""
    doc_sizes = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"),
        "source",
        word_count("text").alias("size"),
    )
    plan = plan_mixture(doc_sizes, **options).filter(col("copies") > 0)
    copy_counts = plan.select(
        col("doc_id").alias("identity"), _source_key(), "copies"
    ).distinct()
    rows = docs.select(
        struct("*").alias("row"),
        xxhash64("doc_id", "text").alias("identity"),
        _source_key(),
    )
    sampled = rows.join(copy_counts, ["identity", "source_key"])
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").alias("weight")
        )
        weighted = sources.join(source_weights, "source_key", "left")
    else:
        spec = SeriesSpec([], "source_key", "chunk")
        numbered = with_row_numbers(with_balanced_chunks(sources, spec), spec, "number")
        weight_cycle = lit([float(weight) for weight in weights])
        weighted = numbered.withColumn(
            "weight", weight_cycle[((col("number") - 1) % len(weights)).cast("int")]
        )
    return materialize(
        weighted.select(*sources.columns, greatest("weight", lit(0.0)).alias("weight"))
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: the source's weight times a global level, limited to the source's cap.

    Sources saturate in order of cap / weight. Assuming that the first k are saturated gives a lower bound on the
    level, which is exact for the true k, so the level is the maximum over all k.
    """
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_copies)
    breakpoints = sources.filter(col("weight") > 0).groupBy(
        (cap / col("weight")).alias("full_at")
    )
    breakpoints = breakpoints.agg(
        F.sum(cap).alias("cap"), F.sum("weight").alias("weight")
    )
    bucketed = breakpoints.withColumn("band", floor(log1p("full_at") * 16))
    running_totals = with_running_totals(
        bucketed, SeriesSpec([], "full_at", "band"), ["cap", "weight"]
    )
    level = try_divide(
        budget - expr("running_cap - cap"),
        expr("total_weight - running_weight + weight"),
    )
    level = running_totals.agg(F.max(level)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, level * col("weight"))).drop(
        "weight"
    )


def _select_rounded_up_units(units: DataFrame, fan_in: int) -> DataFrame:
    """Return ``source_key`` and ``unit`` for units whose ``mass`` rounds up to their capacity (``room``), not down to 0."""
    selected_dfs = []
    for depth in count():
        n_nodes = ceil(col("n_open") / fan_in)
        assigned = units.withColumns(
            {"node": pmod(xxhash64("unit", lit(depth)), n_nodes), "n_open": n_nodes}
        )
        # Process the largest documents first, so the one left unresolved is usually small.
        candidates = sort_array(collect_list(struct("room", "unit", "mass")), asc=False)
        nodes = assigned.groupBy("source_key", "n_open", "node").agg(
            candidates.alias("entrants")
        )
        nodes = materialize(
            nodes.select(
                "source_key",
                "n_open",
                _pivotal_sample(col("entrants"), depth).alias("outcome"),
            )
        )
        is_root = col("n_open") == 1
        rounds_up = col("outcome.open.mass") * 2 >= col("outcome.open.room")
        selected = array_append(
            "outcome.full", when(is_root & rounds_up, col("outcome.open.unit"))
        )
        selected_dfs.append(
            nodes.select("source_key", explode(array_compact(selected)).alias("unit"))
        )
        units = nodes.filter(~is_root).select("source_key", "n_open", "outcome.open.*")
        if units.isEmpty():
            return reduce(DataFrame.union, selected_dfs)


def _pivotal_sample(candidates: Column, depth: int) -> Column:
    """Run sequential pivotal sampling, returning the rounded-up units (``full``) and the unresolved one (``open``)."""

    def pivotal_step(state: Column, candidate: Column) -> Column:
        current = state["open"]
        total = current["mass"] + candidate["mass"]
        min_mass = greatest(total - candidate["room"], lit(0))
        max_mass = least(total, current["room"])
        uniform = (
            pmod(xxhash64(current["unit"], candidate["unit"], lit(depth)), lit(2**53))
            / 2**53
        )

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            is_full = total >= receiver["room"]
            unresolved = when(
                is_full, donor.withField("mass", total - receiver["room"])
            )
            selected = when(
                is_full, array_append(state["full"], receiver["unit"])
            ).otherwise(state["full"])
            return struct(
                unresolved.otherwise(receiver.withField("mass", total)).alias("open"),
                selected.alias("full"),
            )

        current_receives = uniform * (max_mass - min_mass) < current["mass"] - min_mass
        return when(current_receives, transfer_mass(current, candidate)).otherwise(
            transfer_mass(candidate, current)
        )

    initial_state = struct(candidates[0], array()).cast(_ROUNDING_STATE_SCHEMA)
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )
