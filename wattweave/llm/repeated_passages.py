"""Exact substring deduplication of a corpus using run-length indexes.

The corpus is too large to index in one task, so fixed-size byte windows are partitioned by content. A window's
*anchor* is its minimizer, the substring with the smallest hash. Equal windows have equal anchors. Adjacent windows
usually share an anchor too, and are shuffled together as one *segment* (the ``piece`` column).

1. Count the anchors without shuffling any text. A segment whose anchor occurs once cannot contain a repeat.
2. Deduplicate the remaining segments and shuffle them by anchor. Segments with a skewed anchor are split into
   single windows and shuffled by window hash instead, so that every group fits in an index.
3. Index blocks of complete groups and compute matching statistics. Matches of at least one window link all
   occurrences of that window into a chain, and the earliest in each chain is emitted as the first occurrence.
4. Remove from each document the candidate windows that are not first occurrences.

Hashes are used only for partitioning. Equality is checked on the bytes, so the result is exact.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from wattweave.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    find_roots,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from wattweave.llm.groups import BROADCAST_THRESHOLD_BYTES, materialize
from wattweave.llm.run_length_index import RunLengthIndex
from wattweave.llm.texts import flatten_to_bytes
from wattweave.operators.columns import with_columns_once
from wattweave.operators.joins import lookup_join
from wattweave.sources.workspace import ship_library

WINDOW_BYTES = 100
BLOCK_BYTES = 2**17
GROUP_BYTES = 2**19

# Rows are ordered by id. The text hash breaks ties between different texts with the same id or a null id.
_ROW_KEY_COLUMNS = ["doc_order", "variant"]
_WINDOW_SCHEMA = "doc_order long, variant int, start int, stop int"
_WINDOW_TYPES = {
    "doc_order": pa.int64(),
    "variant": pa.int32(),
    "start": pa.int32(),
    "stop": pa.int32(),
}
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_POSITION_BITS = 17
_STRIDE = 2**15
_MAX_COMBINER_SEGMENTS = 100_000


def with_repeat_spans(
    docs_df: DataFrame,
    window: int = WINDOW_BYTES,
    output: str = "repeats",
    whole_characters: bool = False,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Add a struct column of the removed byte ``spans`` and the ``kept`` bytes to rows with ``doc_id`` and ``text``.

    A byte is removed if it is part of a ``window``-byte substring that also starts earlier, either in a document
    with a smaller id or at a lower offset in the same document. Matches may overlap but never cross documents.
    With ``whole_characters``, a character only partly covered by a span is kept. ``group_bytes`` limits memory
    use and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. An existing ``output`` column is
    overwritten, and all other columns are preserved.
    """
    if not 8 <= window <= _STRIDE:
        raise ValueError(f"a window has 8 to {_STRIDE} bytes")
    ship_library(docs_df.sparkSession)
    keyed_df = docs_df.select(struct("*").alias("row"), *_row_key_exprs())
    texts_df = docs_df.select(
        *_row_key_exprs(), _text_to_bytes("text").alias("bytes")
    ).filter(F.length("bytes") >= window)

    candidates_df = _find_shared_segments(texts_df, window)
    skewed_df = candidates_df.filter(col("n_total") * 2 * window > group_bytes).select(
        "anchor", lit(True).alias("crowded")
    )
    flagged_df = lookup_join(
        candidates_df,
        skewed_df.distinct(),
        "anchor",
        spread_by="doc_order",
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
    )
    requests_df = flagged_df.groupBy(_ROW_KEY_COLUMNS).agg(
        collect_set(struct("start", "stop", "anchor", "crowded")).alias("pieces")
    )
    sources_df = texts_df.dropDuplicates(_ROW_KEY_COLUMNS).join(
        requests_df, _ROW_KEY_COLUMNS
    )
    segments_df = sources_df.mapInArrow(
        partial(_extract_segments, window=window),
        f"{_WINDOW_SCHEMA}, route long, piece binary",
    )
    shuffled_df = segments_df.repartition("route").sortWithinPartitions(
        "route", *_ROW_KEY_COLUMNS, "start"
    )
    first_occurrences_df = materialize(
        shuffled_df.mapInArrow(
            partial(_find_first_occurrences, window=window), _WINDOW_SCHEMA
        )
    )

    ranges_df = candidates_df.select(
        *first_occurrences_df.columns, lit(False).alias("is_first")
    ).union(first_occurrences_df.select("*", lit(True)))
    # Materialize before the join so Spark can split the skewed partition of a heavily duplicated row.
    doc_ranges_df = materialize(
        ranges_df.groupBy(_ROW_KEY_COLUMNS).agg(
            collect_set(struct("start", "stop", "is_first")).alias("ranges")
        )
    )

    @arrow_udf("spans array<struct<start: int, stop: int>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            yield _remove_spans(*batch, window, whole_characters)

    result_df = with_columns_once(
        keyed_df.join(doc_ranges_df, _ROW_KEY_COLUMNS, "left"),
        {"found": remove_spans_udf(_text_to_bytes("row.text"), "ranges")},
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs_df.columns if name != output
    ]
    return result_df.select(*passthrough_cols, col("found").alias(output))


def drop_repeated_passages(docs_df: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by ``with_repeat_spans`` from ``text`` at character boundaries, dropping rows this empties."""
    annotated_df = with_repeat_spans(
        docs_df.select("doc_id", "text", _pack_other_columns(docs_df)),
        window,
        whole_characters=True,
    )
    has_repeats = size("repeats.spans") > 0
    deduplicated_text = when(has_repeats, col("repeats.kept").cast("string")).otherwise(
        col("text")
    )
    retained_df = annotated_df.filter(~has_repeats | (F.length("repeats.kept") > 0))
    return retained_df.select(
        *[
            (deduplicated_text if name == "text" else col("others")[name]).alias(name)
            for name in docs_df.columns
        ]
    )


def _pack_other_columns(docs_df: DataFrame) -> Column:
    return struct(
        *[col(f"`{name}`") for name in docs_df.columns if name != "text"]
    ).alias("others")


def _text_to_bytes(column_name: str) -> Column:
    return coalesce(column_name, lit("")).cast("binary")


def _row_key_exprs() -> list[Column]:
    doc_order = coalesce(
        col("doc_id").cast("long"), 2**63 - 1 - shiftrightunsigned(xxhash64("text"), 32)
    )
    return [doc_order.alias("doc_order"), F.hash("text").alias("variant")]


def _find_shared_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the ranges of window start positions whose anchor occurs more than once.

    Counts are pre-aggregated onto one segment per anchor and batch, which receives the global count ``n_total``.
    The other segments are already known to be shared and are salted by document, so a passage that appears in
    every text does not skew a single task.
    """
    # Sort so that a retried task sees the same batches and picks the same segments regardless of input order.
    sorted_df = texts_df.sortWithinPartitions(_ROW_KEY_COLUMNS)
    segments_df = sorted_df.mapInArrow(
        partial(_emit_anchored_segments, window=window),
        f"{_WINDOW_SCHEMA}, anchor long, n_local int",
    )
    salted_df = segments_df.withColumn(
        "salt", when(col("n_local") == 0, col("doc_order"))
    )
    counted_df = salted_df.withColumn(
        "n_total", F.sum("n_local").over(Window.partitionBy("anchor", "salt"))
    )
    return materialize(counted_df.filter(col("n_total") != 1).drop("salt", "n_local"))


def _emit_anchored_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in map(_deduplicate_sorted_batch, batches):
        data, offsets = flatten_to_bytes(batch["bytes"])
        strides = [
            _segment_stride(data, offsets, stride_start, window)
            for stride_start in range(0, len(data) - window + 1, _STRIDE)
        ]
        row, start, stop, anchor, n_occurrences = map(
            np.concatenate, zip(*strides, strict=True)
        )
        anchor_order = np.argsort(anchor)
        group_starts = np.flatnonzero(run_start_mask(anchor[anchor_order]))
        n_local = np.zeros(len(anchor), np.int32)
        n_local[anchor_order[group_starts]] = np.add.reduceat(
            n_occurrences[anchor_order], group_starts
        )
        columns = [
            *batch.select(_ROW_KEY_COLUMNS).take(row).columns,
            start,
            stop,
            anchor.view(np.int64),
            n_local,
        ]
        yield pa.record_batch(columns, [*_WINDOW_TYPES, "anchor", "n_local"])


def _deduplicate_sorted_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    is_new_key = np.any(
        [run_start_mask(batch[name].to_numpy()) for name in _ROW_KEY_COLUMNS], axis=0
    )
    return batch if is_new_key.all() else batch.filter(is_new_key)


def _segment_stride(
    data: np.ndarray, offsets: np.ndarray, stride_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Split one stride of window starts into segments, returning each one's row, start, stop, anchor and anchor count."""
    hashes, minimizers = _compute_minimizers(
        data[stride_start : stride_start + _STRIDE + window - 1], window
    )
    is_start = run_start_mask(minimizers)
    boundaries = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [stride_start, stride_start + len(minimizers) + window]
                )
            )
        ]
        - stride_start
    )
    boundaries = np.concatenate([boundaries, boundaries - window + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    start = np.flatnonzero(is_start)
    stop, anchor = (
        np.append(start[1:], len(minimizers)),
        hashes[minimizers[start] & 2**_POSITION_BITS - 1],
    )
    row = np.searchsorted(offsets, stride_start + start, "right") - 1
    row, start, stop, anchor = (
        array[stride_start + start + window <= offsets[row + 1]]
        for array in (row, start, stop, anchor)
    )
    # Merge adjacent segments with the same anchor, which recurs every few bytes in periodic text.
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(anchor) | run_start_mask(row)), len(row)
    )
    run_starts = run_offsets[:-1]
    shift = stride_start - offsets[row[run_offsets[:-1]]]
    location_columns = (
        array.astype(np.int32)
        for array in (
            row[run_starts],
            start[run_starts] + shift,
            stop[run_offsets[1:] - 1] + shift,
        )
    )
    return *location_columns, anchor[run_starts], np.diff(run_offsets).astype(np.int32)


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all anchor-length substrings and each window's minimum hash, with its position in the low bits."""
    anchor_bytes = max(window // 3, 8)
    hashes = sliding_uint64(data)[: len(data) - 7] * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    for step in _doubling_shifts(8, anchor_bytes):
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_shifts(1, window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return hashes, minimizers


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a span to ``target_width`` when it is repeatedly combined with a shifted copy of itself."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes and shuffle key of each requested segment, keeping only the earliest of nearby duplicates."""
    schema = pa.schema(_WINDOW_TYPES | {"route": pa.int64(), "piece": pa.binary()})
    for segments in _combine_earliest(
        _assign_shuffle_keys(
            _combine_earliest(_iter_requested_segments(batches, window)), window
        )
    ):
        yield pa.record_batch(
            [*map(list, zip(*segments.values(), strict=True)), list(segments)], schema
        )


def _iter_requested_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[bytes, tuple]]:
    for batch in batches:
        requests, offsets = batch["pieces"].values, batch["pieces"].offsets.to_pylist()
        fields = np.stack(
            [
                field.cast(pa.int64()).fill_null(0).to_numpy()
                for field in requests.flatten()
            ],
            axis=1,
        )
        row_keys = zip(
            *(batch[name].to_pylist() for name in _ROW_KEY_COLUMNS), strict=True
        )
        for row_key, text_scalar, bounds in zip(
            row_keys, batch["bytes"], pairwise(offsets), strict=True
        ):
            text = text_scalar.as_py()
            for range_start, range_stop, anchor, is_skewed in fields[
                slice(*bounds)
            ].tolist():
                for start in range(range_start, range_stop, window):
                    stop = min(start + window, range_stop)
                    yield text[start : stop + window - 1], (
                        *row_key,
                        start,
                        stop,
                        None if is_skewed else anchor,
                    )


def _assign_shuffle_keys(
    segment_batches: Iterable[dict[bytes, tuple]], window: int
) -> Iterator[tuple[bytes, tuple]]:
    """Split segments that have no shuffle key into single windows, each keyed by its own hash."""
    for segments in segment_batches:
        for segment, location in segments.items():
            *row_key, start, stop, shuffle_key = location
            if shuffle_key is not None:
                yield segment, location
                continue
            for shift in range(stop - start):
                window_data = segment[shift : shift + window]
                yield window_data, (
                    *row_key,
                    start + shift,
                    start + shift + 1,
                    xxhash.xxh3_64_intdigest(window_data) >> 1,
                )


def _combine_earliest(
    segments: Iterable[tuple[bytes, tuple]],
) -> Iterator[dict[bytes, tuple]]:
    """Deduplicate segments in a bounded map-side combiner, keeping the earliest location of each."""
    earliest_locations: dict[bytes, tuple] = {}
    for segment, location in segments:
        if location < earliest_locations.setdefault(segment, location):
            earliest_locations[segment] = location
        if len(earliest_locations) == _MAX_COMBINER_SEGMENTS:
            yield earliest_locations
            earliest_locations = {}
    if earliest_locations:
        yield earliest_locations


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows with no earlier occurrence. Input must be sorted by shuffle key and location."""
    for can_match, block in _pack_groups_into_blocks(
        _group_by_shuffle_key(batches), window
    ):
        locations = np.array(list(block.values()))
        if can_match:
            segment_idx, start, stop = _find_unmatched_ranges(
                RunLengthIndex(list(block)), window
            )
        else:
            segment_idx = slice(None)
            start = 0
            stop = np.fromiter(map(len, block), np.int64) - window + 1
        *row_key, segment_start = locations[segment_idx].T
        yield pa.record_batch(
            [*row_key, segment_start + start, segment_start + stop],
            pa.schema(_WINDOW_TYPES),
        )


def _find_unmatched_ranges(
    index: RunLengthIndex, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and segment-relative start and stop of each range of windows with no earlier match."""
    length, source = index.matching_statistics()
    position = np.arange(len(length))
    is_match = length >= window
    chain_root = find_roots(np.where(is_match, source, position))
    earliest = position.copy()
    np.minimum.at(earliest, chain_root[is_match], position[is_match])
    start, stop = _mask_to_ranges(
        (earliest[chain_root] == position) & (index.bytes_left() >= window)
    )
    segment_idx = np.searchsorted(index.offsets, start, "right") - 1
    return (
        segment_idx,
        start - index.offsets[segment_idx],
        stop - index.offsets[segment_idx],
    )


def _group_by_shuffle_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[bytes, tuple]]:
    """Yield one dict per shuffle key, mapping each distinct segment to its first location."""
    column_names = ("route", "piece", *_ROW_KEY_COLUMNS, "start")
    batch_columns = (
        [batch[name].to_numpy(False).tolist() for name in column_names]
        for batch in batches
    )
    for _, rows in groupby(
        (row for columns in batch_columns for row in zip(*columns, strict=True)),
        itemgetter(0),
    ):
        group: dict[bytes, tuple] = {}
        for row in rows:
            group.setdefault(row[1], row[2:])
        yield group


def _pack_groups_into_blocks(
    groups: Iterable[dict[bytes, tuple]], window: int
) -> Iterator[tuple[bool, dict[bytes, tuple]]]:
    """Pack whole groups into blocks of about ``BLOCK_BYTES``, separating groups that can contain a match from the rest.

    Every window of a segment covers its middle bytes, so a single-segment group can contain a match only if
    those bytes also occur earlier in the segment.
    """
    blocks, block_sizes = defaultdict(dict), Counter()
    for group in groups:
        segment = next(iter(group))
        can_match = (
            len(group) > 1
            or segment.find(segment[-window:window]) < len(segment) - window
        )
        blocks[can_match] |= group
        block_sizes[can_match] += sum(map(len, group))
        if block_sizes[can_match] >= BLOCK_BYTES:
            block_sizes[can_match] = 0
            yield can_match, blocks.pop(can_match)
    yield from blocks.items()


def _mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _remove_spans(
    texts: pa.Array, ranges: pa.ListArray, window: int, whole_characters: bool
) -> pa.StructArray:
    start, stop, is_first = (
        field.to_numpy(False) for field in ranges.flatten().flatten()
    )
    row_bounds = pairwise(
        lengths_to_offsets(ranges.value_lengths().fill_null(0).to_numpy()).tolist()
    )
    all_spans, kept_texts = [], []
    for text_scalar, (low, high) in zip(texts, row_bounds, strict=True):
        text = text_scalar.as_py()
        spans = (
            _compute_repeated_spans(
                start[low:high], stop[low:high], is_first[low:high], window
            )
            if low < high
            else []
        )
        if whole_characters:
            spans = [
                (
                    _align_to_char_boundary(text, span_start, 1),
                    _align_to_char_boundary(text, span_stop, -1),
                )
                for span_start, span_stop in spans
            ]
            spans = [
                (span_start, span_stop)
                for span_start, span_stop in spans
                if span_start < span_stop
            ]
        all_spans.append(spans)
        kept_texts.append(
            b"".join(
                text[left[1] : right[0]]
                for left, right in pairwise([(0, 0), *spans, (len(text), 0)])
            )
        )
    flat_spans = pa.array([span for spans in all_spans for span in spans], _SPAN_TYPE)
    spans = to_list_array(
        flat_spans, lengths_to_offsets(np.fromiter(map(len, all_spans), np.int64))
    )
    return pa.StructArray.from_arrays(
        [spans, pa.array(kept_texts, pa.binary())], ["spans", "kept"]
    )


def _compute_repeated_spans(
    start: np.ndarray, stop: np.ndarray, is_first: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans of windows that are in a candidate range but not in a first-occurrence range."""
    boundaries = np.sort(np.concatenate([start, stop]))

    def is_covered_by(range_mask: np.ndarray) -> np.ndarray:
        return np.sort(start[range_mask]).searchsorted(boundaries, "right") > np.sort(
            stop[range_mask]
        ).searchsorted(boundaries, "right")

    spans: list[tuple[int, int]] = []
    for range_start, range_stop in boundaries[
        _mask_to_ranges(is_covered_by(~is_first) & ~is_covered_by(is_first)).T
    ].tolist():
        if spans and range_start <= spans[-1][1]:
            range_start = spans.pop()[0]
        spans.append((range_start, range_stop + window - 1))
    return spans


def _align_to_char_boundary(text: bytes, position: int, direction: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += direction
    return position
