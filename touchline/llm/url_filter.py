"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of a join."""

import string
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bloom_cascade import BYTES_PER_LISTED_KEY, BloomCascade, fingerprint
from touchline.llm.frames import get_broadcast_limit, bucket, materialize_and_measure
from touchline.llm.words import counts_to_offsets
from touchline.session import run_concurrently
from touchline.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Suffix that marks block list keys. It cannot occur in a host or path.
_BLOCK_LIST_MARKER = "#"
_UNLISTED, _ALLOWED, _BLOCKED = range(3)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host starts after the first ``://`` and ends at ``/``. Both host and path end at ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _candidate_rule_keys(shapes: list[list[int]]) -> Column:
    """Build a row's lookup keys, longest first, from a host suffix and path prefix for each rule shape.

    A shape is ``[host label count, path length]``. A path length of -1 denotes a block list key, which sorts last.
    """
    labels = F.split("host", r"\.")

    def build_key(shape: Column) -> Column:
        domain = F.array_join(F.slice(labels, -shape[0], shape[0]), ".")
        key = F.concat(
            domain,
            F.when(shape[1] < 0, _BLOCK_LIST_MARKER).otherwise(
                F.left("path", shape[1])
            ),
        )
        return F.struct(
            F.when(shape[1] >= 0, F.length(key)).alias("length"),
            shape[0],
            key.alias("key"),
        )

    applicable_shapes = F.filter(
        F.from_json(F.lit(str(shapes)), "array<array<int>>"),
        lambda shape: (shape[0] <= F.size(labels)) & (shape[1] <= F.length("path")),
    )
    return F.sort_array(F.transform(applicable_shapes, build_key), asc=False)["key"]


def _lookup_key_statuses(
    listed_filter: BloomCascade, blocked_filter: BloomCascade, keys: Column
) -> Column:
    """Return the status of each key in an array: unlisted, allowed or blocked."""

    @F.arrow_udf("array<tinyint>")
    def lookup_statuses(key_lists: pa.Array) -> pa.Array:
        fingerprints = pc.list_flatten(key_lists)
        is_listed = listed_filter.contains(fingerprints)
        statuses = np.zeros(len(fingerprints), np.int8)
        statuses[is_listed] = np.where(
            blocked_filter.contains(fingerprints.filter(is_listed)), _BLOCKED, _ALLOWED
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(pc.list_value_length(key_lists).to_numpy()), statuses
        )

    return lookup_statuses(F.transform(keys, fingerprint))


def _build_rule_entries(rules: DataFrame, block_list: DataFrame | None) -> DataFrame:
    """Return the ``key``, ``shape`` and ``verdict`` of every valid rule and block list host."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    num_labels = F.size(F.split(host, r"\."))
    valid_rules = rules.where(
        (host != "")
        & F.col("verdict").isin(ALLOW, BLOCK)
        & ((path == "") | path.startswith("/"))
    )
    entries = valid_rules.select(
        F.concat(host, path), F.array(num_labels, F.length(path)), "verdict"
    )
    if block_list is not None:
        hosts = block_list.where(host != "")
        entries = entries.union(
            hosts.select(
                F.concat(host, F.lit(_BLOCK_LIST_MARKER)),
                F.array(num_labels, F.lit(-1)),
                F.lit(BLOCK),
            )
        )
    return entries.toDF("key", "shape", "verdict")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_list: DataFrame | None = None,
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the best match, or null) and ``verdict`` columns to ``pages``.

    A rule has a ``host``, a ``path`` and a ``verdict`` (allow or block). It matches URLs on that host or any subdomain
    whose path starts with the rule's path. The longest rule takes precedence, with ties going to the longer host; a
    rule listed as both allow and block is treated as block. A null rule path is treated as empty, and rules without a
    host or verdict are ignored. If no rule matches, a URL is blocked when its host or a parent domain is a ``host`` in
    ``block_list``, and gets ``default`` otherwise.

    An initial pass generates every lookup key for the URLs in ``pages``. Over that universe, one cascade tests exactly
    which keys are listed and a second tests which of those are blocked, so the pages are classified without a shuffle.
    Lists that exceed the session's broadcast limit are hash-partitioned and applied in multiple passes.

    Null URLs and URLs without ``://`` get an empty host and path. Duplicate rows are preserved, existing columns named
    like the four output columns are overwritten, and empty input produces empty output.
    """
    rules, num_rules = materialize_and_measure(_build_rule_entries(rules, block_list))
    keys = _candidate_rule_keys(
        sorted(row.shape for row in rules.select("shape").distinct().collect())
    )
    parsed = pages.withColumns(extract_host_and_path(F.col(url_column).cast("string")))
    universe = parsed.select(F.explode(keys).alias("key"))
    num_passes = (
        min(
            num_rules * BYTES_PER_LISTED_KEY // max(get_broadcast_limit(pages), 1),
            num_rules,
        )
        + 1
    )

    keys_column, status_column = (
        f"{name}_{uuid.uuid4().hex}" for name in ("keys", "standings")
    )
    classified = parsed.withColumn(keys_column, keys).withColumn(
        status_column, F.array().cast("array<tinyint>")
    )
    for pass_index in range(num_passes):
        pass_statuses = _lookup_statuses_for_pass(
            rules, universe, F.col(keys_column), pass_index, num_passes
        )
        merged = F.zip_with(
            pass_statuses, status_column, lambda new, old: F.coalesce(new, old)
        )
        classified = (materialize(classified) if pass_index else classified).withColumn(
            status_column, merged
        )
    match = F.get(
        F.filter(
            F.arrays_zip(keys_column, status_column),
            lambda entry: entry[status_column] != _UNLISTED,
        ),
        0,
    )
    rule = F.when(~match[keys_column].endswith(_BLOCK_LIST_MARKER), match[keys_column])
    verdict = (
        F.when(match[status_column] == _BLOCKED, BLOCK)
        .when(match[status_column] == _ALLOWED, ALLOW)
        .otherwise(default)
    )
    return classified.withColumns({"rule": rule, "verdict": verdict}).drop(
        keys_column, status_column
    )


def _lookup_statuses_for_pass(
    rules: DataFrame,
    universe: DataFrame,
    keys: Column,
    pass_index: int,
    num_passes: int,
) -> Column:
    """Return the status of each key in this pass's hash bucket, and null for the row's other keys."""

    def select_bucket_keys(df: DataFrame) -> DataFrame:
        return df.where(bucket(num_passes, "key") == pass_index).select(
            fingerprint(F.col("key")).alias("key")
        )

    listed_filter, blocked_filter = run_concurrently(
        rules.sparkSession,
        partial(
            BloomCascade.build, select_bucket_keys(rules), select_bucket_keys(universe)
        ),
        partial(
            BloomCascade.build,
            select_bucket_keys(rules.where(F.col("verdict") == BLOCK)),
            select_bucket_keys(rules),
        ),
    )
    statuses = _lookup_key_statuses(listed_filter, blocked_filter, keys)
    return F.zip_with(
        keys,
        statuses,
        lambda key, status: F.when(bucket(num_passes, key) == pass_index, status),
    )
