"""URL allowlist and blocklist filtering using a sorted, memory-mapped array of rule digests.

Spark hashes and sorts the rules. Each executor fetches the result once and writes it to a single file that all
its Python workers memory-map, so millions of rules use page cache rather than heap. Each URL expands to a few
candidate lookup keys. The keys are looked up by vectorised binary search on their 64-bit xxhash, and every hit
is verified against the stored string. The URLs are never shuffled.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    xxhash64,
)

from wattweave.llm.arrays import expand_segments, run_start_mask
from wattweave.llm.texts import make_text_udf, whole_text
from wattweave.sources import files
from wattweave.sources.workspace import new_folder

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 4 * 2**30

# Must match the seed of Spark's xxhash64.
_SEED = 42
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ROWS_PER_SEGMENT = 2**20


@dataclass(frozen=True)
class RuleIndex:
    """Index metadata: the sorted files' names, and the distinct host label counts and path lengths of the rules."""

    file_names: tuple[str, ...]
    host_labels: tuple[int, ...]
    path_lengths: tuple[int, ...]


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _lower_ascii(regexp_extract(whole_text(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(whole_text(url), _HOST_AND_PATH_PATTERN, 2)


def build_rule_index(
    rules_df: DataFrame, max_bytes: int = MAX_INDEX_BYTES
) -> RuleIndex:
    """Index rules with ``host``, ``path`` and ``verdict`` columns, and distribute the index to the executors' disks.

    A null or empty path matches every path, and a missing leading slash is added. Rules without a host or
    with a verdict other than allow or block are dropped. If duplicate rules conflict, block takes precedence.
    """
    spark = rules_df.sparkSession
    index_dir = new_folder(rules_df.sparkSession, "url-rules")
    valid_df = rules_df.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    normalized_path = regexp_replace(whole_text("path"), "^(?=[^/])", "/")
    grouped_rules = valid_df.groupBy(
        _lower_ascii(whole_text("host")).alias("host"), normalized_path.alias("path")
    )
    grouped_rules.agg(bool_or(col("verdict") == BLOCK).alias("blocks")).select(
        xxhash64(concat("host", "path")).alias("digest"),
        concat("host", "path").alias("rule"),
        "blocks",
        size(split("host", r"\.")).alias("host_labels"),
        F.length("path").alias("path_length"),
    ).orderBy("digest").write.parquet(index_dir)
    if (index_bytes := files.total_bytes(spark, index_dir)) > max_bytes:
        raise ValueError(
            f"the rules take {index_bytes} bytes on every executor's disk; raise max_bytes to allow that"
        )
    file_names = files.list_names(spark, index_dir)
    for name in file_names:
        spark.sparkContext.addFile(f"{index_dir}/{name}")
    label_counts, path_lengths = (
        spark.read.parquet(index_dir)
        .agg(collect_set("host_labels"), collect_set("path_length"))
        .first()
    )
    return RuleIndex(
        tuple(file_names), tuple(sorted(label_counts)), tuple(sorted(path_lengths))
    )


def match_url_rule(url: Column | str, index: RuleIndex, default: str = ALLOW) -> Column:
    """Return a struct of the best matching ``rule`` and its ``verdict``, or of null and ``default`` if none matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host. Null URLs and URLs without ``://`` never match.
    Each row is evaluated independently, including duplicates, and no other column is read.
    """

    def match_batch(host_paths: pa.Array) -> pa.Array:
        candidates = [
            list(_generate_lookup_keys(host_path, index))
            for host_path in host_paths.to_pylist()
        ]
        url_idx, _ = expand_segments(np.fromiter(map(len, candidates), np.int64))
        keys = pa.array(
            [
                key
                for url_keys in candidates
                for key in sorted(url_keys, key=len, reverse=True)
            ],
            pa.string(),
        )
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(key, _SEED) for key in keys.to_numpy(False)),
            np.uint64,
        )
        is_rule, is_blocked = probe_index(
            _load_mapped_index(index), digests.view(np.int64), keys
        )
        hits = np.flatnonzero(is_rule)
        hits = hits[run_start_mask(url_idx[hits])]
        best_match = np.full(len(host_paths), -1)
        best_match[url_idx[hits]] = hits
        best_match = pa.array(best_match, mask=best_match < 0)
        verdict = pc.if_else(
            pa.array(is_blocked).take(best_match), BLOCK, ALLOW
        ).fill_null(default)
        return pa.StructArray.from_arrays(
            [keys.take(best_match), verdict], ["rule", "verdict"]
        )

    return make_text_udf(match_batch, "rule string, verdict string")(
        concat(url_host(url), url_path(url))
    )


def probe_index(
    segments: list[pa.RecordBatch], digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the keys that match any rule and a block rule. Hash collisions are resolved by string comparison."""
    is_rule, is_blocked = np.zeros((2, len(keys)), bool)
    for segment in segments:
        stored_digests = segment["digest"].to_numpy()
        probe_idx = np.flatnonzero(
            (digests >= stored_digests[0]) & (digests <= stored_digests[-1])
        )
        start, end = (
            np.searchsorted(stored_digests, digests[probe_idx], side)
            for side in ("left", "right")
        )
        hit_idx, offset = expand_segments(end - start)
        candidate_rules = segment.take(start[hit_idx] + offset)
        is_match = pc.equal(
            candidate_rules["rule"], keys.take(probe_idx[hit_idx])
        ).to_numpy(False)
        is_rule[probe_idx[hit_idx][is_match]] = True
        is_blocked[probe_idx[hit_idx][is_match]] = candidate_rules["blocks"].to_numpy(
            False
        )[is_match]
    return is_rule, is_blocked


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _generate_lookup_keys(host_path: str, index: RuleIndex) -> Iterator[str]:
    """Yield every host suffix and path prefix combination whose lengths occur in the index, longest host first."""
    host, slash, rest = host_path.partition("/")
    labels, path = host.split("."), slash + rest
    for n_labels in reversed(index.host_labels):
        if n_labels <= len(labels):
            suffix = ".".join(labels[-n_labels:])
            yield from (
                suffix + path[:length]
                for length in index.path_lengths
                if length <= len(path)
            )


def _load_mapped_index(index: RuleIndex) -> list[pa.RecordBatch]:
    """Memory-map this executor's copy of the index. On first use, convert the fetched files to an Arrow file beside them."""
    part_paths = [SparkFiles.get(name) for name in index.file_names]
    arrow_path = f"{part_paths[0]}.arrow"
    if not os.path.exists(arrow_path):
        schema = pa.schema(
            {"digest": pa.int64(), "rule": pa.string(), "blocks": pa.bool_()}
        )
        with pa.ipc.new_file(
            tmp_path := f"{arrow_path}.{uuid.uuid4().hex}", schema
        ) as writer:
            for part_path in part_paths:
                for segment in pq.ParquetFile(part_path).iter_batches(
                    _ROWS_PER_SEGMENT, columns=schema.names
                ):
                    writer.write_batch(segment.cast(schema))
        os.replace(tmp_path, arrow_path)
    return pa.ipc.open_file(pa.memory_map(arrow_path)).read_all().to_batches()
