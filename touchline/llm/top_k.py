"""Exact top-k maximum inner product search over integer vectors, using one ball tree per shard."""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.ball_tree import NO_SCORE, BallTree, TopKMatches
from touchline.llm.frames import get_broadcast_limit, bucket
from touchline.llm.words import expand_group_indices
from touchline.sources.folders import materialize

_MAX_SQUARED_NORM = 2.0**62


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Null, non-finite and out-of-range values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    deduped = vectors.groupBy("id").agg(
        F.min(F.when(squared_norm < _MAX_SQUARED_NORM, F.col("vector"))).alias("vector")
    )
    return materialize(deduped.dropna())


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[expand_group_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_shards(
    batches: Iterable[pa.RecordBatch], block: tuple, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    top_k = TopKMatches(*block)
    for batch in batches:
        for start in range(0, len(batch), shard_rows):
            shard = batch.slice(start, shard_rows)
            BallTree(shard["id"].to_numpy(), _to_matrix(shard["vector"])).search(top_k)
    hits = np.nonzero(
        (top_k.scores > NO_SCORE) & (top_k.scores >= top_k.floors[:, None])
    )
    yield pa.record_batch(
        [top_k.query_ids[hits[0]], top_k.ids[hits], top_k.scores[hits]],
        ["query_id", "id", "score"],
    )


def _search_block(
    candidates: DataFrame, block: pa.Table, k: int, shard_rows: int
) -> DataFrame:
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block["vector"].combine_chunks())

    def search(df: DataFrame, min_scores: np.ndarray) -> DataFrame:
        search_partition = partial(
            _search_shards,
            block=(query_ids, queries, k, min_scores),
            shard_rows=shard_rows,
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        matches = df.mapInArrow(search_partition, "query_id long, id long, score long")
        ranked = matches.select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        return ranked.where(F.col("rank") <= k).withColumnRenamed("id", "vec_id")

    min_scores = np.full(len(query_ids), NO_SCORE)
    sample = candidates.sparkSession.read.schema(candidates.schema).parquet(
        max(candidates.inputFiles())
    )
    kth_matches = (
        search(sample.limit(shard_rows), min_scores).where(F.col("rank") == k).toArrow()
    )
    min_scores[np.searchsorted(query_ids, kth_matches["query_id"].to_numpy())] = (
        kth_matches["score"].to_numpy()
    )
    return materialize(search(candidates, min_scores))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Queries are sent to the candidate partitions in blocks sized to the session's broadcast limit, so the search does
    not shuffle the candidates. One shard is searched first, and its ``k``-th score is passed to every task as a lower
    bound, which the task tightens shard by shard during the full search.

    Vectors are integer arrays, and shorter ones are zero-padded. Ties go to the smaller id, and a query never matches
    its own id. Rows with a null id, vector or component are dropped, as are vectors whose norm is large enough to
    overflow a 64-bit score. Ids are deduplicated by keeping the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or shard_rows < 1:
        raise ValueError("k and the size of a shard must be positive.")
    queries, candidates = (
        _valid_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    num_queries, dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = min(
        math.ceil(
            8
            * num_queries
            * ((dim or 0) + 2 * k + 2)
            / max(get_broadcast_limit(queries), 1)
        ),
        num_queries,
    )
    results = [
        queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        ).limit(0)
    ]
    for block_index in range(num_blocks):
        block = (
            queries.where(bucket(num_blocks, "id") == block_index)
            .toArrow()
            .sort_by("id")
        )
        if len(block):
            results.append(_search_block(candidates, block, k, shard_rows))
    return reduce(DataFrame.union, results)
