"""Cluster near-duplicate documents with an exact n-gram Jaccard self-join based on signature trees.

Spark partitions documents into blocks of bounded size, and each block is self-joined with a signature tree:

1. Collapse documents with identical shingle sets into a canonical document, the one with the smallest id.
2. Block on each document's minimum shingle to form initial clusters. This finds most matches with only one block
   assignment per document.
3. Prune candidates. A document can match outside its cluster only if most of its shingles occur outside that cluster,
   and a corpus-wide shingle count identifies the few documents that qualify.
4. Block the candidates on their rarest shingles (prefix filtering), so every matching pair is sure to share a block.
5. Merge the clusters connected in step 4.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.frames import (
    sanitize_utf8,
    bucket,
    select_id_and_text,
    materialize_and_measure,
)
from touchline.llm.lookups import join_lookup, prepare_lookup_table
from touchline.llm.shingles import shared_shingle_bounds, shingle_profile, shingles
from touchline.llm.signature_tree import merge_similar, similar_pairs
from touchline.sources.folders import materialize

_ROW_OVERHEAD = 256
_CHUNKS_PER_TILE_SIDE = 8
_IS_ORIGINAL = "doc_id = original AND n_shingles > 0"


def _chunks_needed(capacity: int, condition: Column | None = None) -> Column:
    weight = F.col("n_shingles") + _ROW_OVERHEAD
    weight = weight if condition is None else F.when(condition, weight)
    return F.least(F.ceil(F.sum(weight) / capacity), F.count(weight))


def _select_texts_with_hash(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return select_id_and_text(docs, id_column, text_column).withColumn(
        "version", F.xxhash64("text")
    )


def _unpack_shingle_sets(group: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    group = group.take(np.unique(group["doc_id"].to_numpy(), return_index=True)[1])
    shingle_lists = group["shingles"].combine_chunks()
    return group, np.split(
        shingle_lists.values.to_numpy().view(np.uint64),
        shingle_lists.offsets.to_numpy()[1:-1],
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``chunk_shingles`` is the target chunk size for splitting large blocks and does not affect results. The only
    approximation is that shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    chunk_shingles: int = 100_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.chunk_shingles < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the similarity between 1 and 100 percent."
            )

    def components(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per id: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        Texts are never truncated. A null, empty or blank text has no shingles and forms a singleton component. The
        similarity threshold is inclusive. For duplicate ids, only the text with the smallest hash is used. Rows with a
        null id match nothing and produce a single row with a null component. Other columns are ignored, and empty
        input gives an empty result.
        """
        texts = _select_texts_with_hash(docs, id_column, text_column)
        members, total_shingles = self._with_originals(texts)
        initial_clusters = self._likely_classes(texts, members.where(_IS_ORIGINAL))
        members = materialize(
            members.join(initial_clusters, "original", "left").withColumn(
                "label", F.coalesce("label", "original")
            )
        )
        shingle_sets = self._unsettled_sets(texts, members, total_shingles)
        roots = connected_components(self._remaining_links(shingle_sets)).toDF(
            "label", "root"
        )
        return members.join(roots, "label", "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "label").alias("component_id")
        )

    def links(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the matching pairs as ``doc_id``, a larger ``other_id`` and their ``similarity``.

        Documents with identical shingle sets are each paired with their canonical document, which represents them in
        pairs with other sets. All such pairs are listed, so the output is quadratic in the size of a near-duplicate
        cluster. Edge cases are handled as in ``components``.
        """
        texts = _select_texts_with_hash(docs, id_column, text_column)
        members, total_shingles = self._with_originals(texts)
        shingle_sets = self._unsettled_sets(
            texts, members.withColumn("label", F.col("original")), total_shingles
        )
        tiles = self._tiles(
            self._prefix_seats(shingle_sets).withColumn("root", F.col("doc_id")),
            shingle_sets,
        )
        grouped = tiles.select("block", "part", "doc_id", "shingles").groupBy(
            "block", "part"
        )
        pairs = grouped.applyInArrow(
            lambda group: self._pair(group),
            "doc_id long, other_id long, similarity double",
        )
        return pairs.distinct().union(
            members.where("doc_id != original").select("original", "doc_id", F.lit(1.0))
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns.

        Duplicate ids are reduced to one row. Rows with a null id are all kept.
        """
        near_duplicates = (
            self.components(docs, id_column, text_column)
            .where("doc_id != component_id")
            .select("doc_id")
        )
        text_hash = F.xxhash64(sanitize_utf8(text_column))
        rows = docs.select(
            F.col(id_column).cast("long"), text_hash, F.struct("*")
        ).toDF("doc_id", "version", "row")
        duplicate_ids = materialize(
            rows.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
        )
        unique_rows = join_lookup(
            rows, near_duplicates.union(duplicate_ids), ["doc_id"], "left_anti"
        )
        versions = join_lookup(
            rows,
            duplicate_ids.join(near_duplicates, "doc_id", "left_anti"),
            ["doc_id"],
            "left_semi",
        )
        deduplicated_rows = versions.groupBy("doc_id").agg(
            F.min_by("row", "version").alias("row")
        )
        return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))

    def _with_originals(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return each id's shingle profile and the total shingle count.

        The ``original`` column holds the canonical id: the smallest id with the same shingle set.
        """
        profile = F.struct(
            "version", shingle_profile("text", self.shingle_words).alias("set")
        )
        profiles = (
            texts.select("doc_id", profile.alias("profile"))
            .groupBy("doc_id")
            .agg(F.min("profile").alias("one"))
        )
        profiles, total_shingles = materialize_and_measure(
            profiles.select("doc_id", "one.version", "one.set.*"), F.col("n_shingles")
        )
        canonical_ids = (
            profiles.where(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("original"), F.count("doc_id").alias("copies"))
            .where(F.col("copies") > 1)
        )
        canonical_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("original", "doc_id")
        ).alias("original")
        members = profiles.join(
            prepare_lookup_table(canonical_ids.drop("copies")), "digest", "left"
        )
        return (
            members.select("doc_id", "version", "n_shingles", "least", canonical_id),
            total_shingles,
        )

    def _with_sets(self, texts: DataFrame, selected_docs: DataFrame) -> DataFrame:
        joined = join_lookup(texts, selected_docs, ["doc_id", "version"])
        return joined.withColumn("shingles", shingles("text", self.shingle_words)).drop(
            "text", "version"
        )

    def _likely_classes(self, texts: DataFrame, canonical_docs: DataFrame) -> DataFrame:
        """Block on the minimum shingle and return the ``label`` of each ``original`` clustered with a smaller id."""
        num_chunks = _chunks_needed(self.chunk_shingles).alias("chunks")
        blocks = canonical_docs.groupBy("least").agg(
            F.min("doc_id").alias("block"), num_chunks, F.count("*").alias("seats")
        )
        blocks = blocks.where("seats > 1").drop("seats")
        assignments = canonical_docs.join(prepare_lookup_table(blocks), "least").select(
            "doc_id", "version", "block", "chunks"
        )
        joined = self._join_chunks(
            self._with_sets(texts, assignments).withColumn("label", F.col("doc_id"))
        )
        return (
            joined.where(F.col("doc_id") != F.col("root"))
            .select("doc_id", "root")
            .toDF("original", "label")
        )

    def _unsettled_sets(
        self, texts: DataFrame, members: DataFrame, total_shingles: int
    ) -> DataFrame:
        """Return the shingle sets of documents that overlap other clusters enough for a cross-cluster match."""
        non_roots = members.where("doc_id != label").selectExpr(
            "doc_id", "label", f"{_IS_ORIGINAL} AS own"
        )
        labelled = (
            join_lookup(texts, non_roots, ["doc_id"], "left")
            .where(F.col("doc_id").isNotNull() & F.coalesce("own", F.lit(True)))
            .withColumn("label", F.coalesce("label", "doc_id"))
        )
        candidates = (
            members.where(_IS_ORIGINAL)
            .join(
                materialize(
                    shared_shingle_bounds(labelled, self.shingle_words, total_shingles)
                ),
                "label",
            )
            .where(100 * F.col("shared") >= self.percent * F.col("n_shingles"))
            .select("doc_id", "version", "label", "n_shingles")
        )
        return materialize(
            self._with_sets(texts, candidates).dropDuplicates(["doc_id"])
        )

    def _prefix_seats(self, shingle_sets: DataFrame) -> DataFrame:
        """Return assignments (``block``, ``doc_id``) in which every matching cross-cluster pair shares a block.

        Uses prefix filtering: with shingles sorted rarest first, matching sets share one before the last ``percent`` of
        either set. Each block is keyed by the smallest id with that shingle in its prefix, so the many shingles shared
        by a group of near-duplicates produce only a few blocks.
        """
        spans_clusters = F.min("label") != F.max("label")
        doc_shingles = shingle_sets.select(
            "doc_id", "label", "n_shingles", F.explode("shingles").alias("shingle")
        )
        doc_freqs = (
            doc_shingles.groupBy("shingle")
            .agg(F.count("*").alias("holders"), spans_clusters.alias("bridges"))
            .where("bridges")
        )
        min_overlap = F.expr(f"(n_shingles * {self.percent} + 99) div 100")
        prefix = F.slice(
            "ranked.shingle",
            1,
            F.greatest(F.size("ranked") - min_overlap + 1, F.lit(0)).cast("int"),
        )
        prefixes = materialize(
            doc_shingles.join(materialize(doc_freqs), "shingle")
            .groupBy("doc_id", "label", "n_shingles")
            .agg(
                F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
                    "ranked"
                )
            )
            .select("doc_id", "label", "n_shingles", F.explode(prefix).alias("shingle"))
        )
        blocks = prefixes.groupBy("shingle").agg(
            F.min("doc_id").alias("block"), spans_clusters.alias("bridges")
        )
        assignments = prefixes.join(materialize(blocks.where("bridges")), "shingle")
        return materialize(
            assignments.select("block", "doc_id", "n_shingles").distinct()
        )

    def _remaining_links(self, shingle_sets: DataFrame) -> DataFrame:
        """Return enough edges (label pairs) to connect all clusters that have matching documents."""
        assignments = self._prefix_seats(shingle_sets)
        chunk_counts = assignments.groupBy("block").agg(
            _chunks_needed(self.chunk_shingles).alias("chunks")
        )
        assignments = assignments.join(prepare_lookup_table(chunk_counts), "block")
        intra_chunk = materialize(
            self._join_chunks(
                assignments.drop("n_shingles").join(shingle_sets, "doc_id")
            )
        )
        split_blocks = assignments.where(F.col("chunks") > 1).join(
            intra_chunk.drop("label").distinct(), ["block", "doc_id"]
        )
        cross_chunk = self._join_parts(
            self._tiles(materialize(split_blocks), shingle_sets).withColumn(
                "known", F.col("root")
            )
        )
        return intra_chunk.union(cross_chunk).select("label", "root_label")

    def _join_chunks(self, assignments: DataFrame) -> DataFrame:
        """Self-join each chunk of each block, replicating the block's first document to all chunks to connect them."""
        all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
        hashed_chunk = F.array(bucket(F.col("chunks"), "doc_id"))
        chunk = F.explode(
            F.when(F.col("doc_id") == F.col("block"), all_chunks).otherwise(
                hashed_chunk
            )
        )
        return self._join_parts(
            assignments.withColumn("part", chunk).withColumn("known", F.col("label"))
        )

    def _tiles(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Split each block into tiles (pairs of chunks) that together cover its document pairs.

        Documents whose ``root`` is the block's first document are already connected and need no comparison with each
        other. A large near-duplicate cluster therefore costs its size times the number of unconnected documents in the
        block, rather than its size squared.
        """
        is_connected = F.col("root") == F.col("block")
        capacity = _CHUNKS_PER_TILE_SIDE * self.chunk_shingles
        chunk_counts = assignments.groupBy("block").agg(
            _chunks_needed(capacity, ~is_connected).alias("loose"),
            _chunks_needed(capacity, is_connected).alias("tied"),
        )
        unconnected_chunks = F.col("loose")
        connected_chunks = F.col("tied")
        chunk = F.col("chunk")
        paired_chunks = F.sequence(
            F.lit(0),
            F.when(is_connected, unconnected_chunks).otherwise(
                unconnected_chunks + connected_chunks
            )
            - 1,
        )
        tiles = F.transform(
            F.array_remove(paired_chunks, chunk),
            lambda other: F.sort_array(F.array(chunk, other)),
        )
        return (
            assignments.join(
                prepare_lookup_table(chunk_counts.where(unconnected_chunks > 0)),
                "block",
            )
            .withColumn(
                "chunk",
                F.when(
                    is_connected,
                    unconnected_chunks + bucket(connected_chunks, "doc_id"),
                ).otherwise(bucket(unconnected_chunks, "doc_id")),
            )
            .join(shingle_sets, "doc_id")
            .withColumn("part", F.explode(tiles))
        )

    def _join_parts(self, assignments: DataFrame) -> DataFrame:
        """Cluster each (``block``, ``part``) group with a signature tree. ``root`` is a local cluster's smallest id."""
        grouped = assignments.select(
            "block", "part", "doc_id", "label", "known", "shingles"
        ).groupBy("block", "part")
        schema = "block long, doc_id long, label long, root long, root_label long"
        return grouped.applyInArrow(lambda group: self._connect(group), schema)

    def _connect(self, group: pa.Table) -> pa.Table:
        group, shingle_sets = _unpack_shingle_sets(group)
        cluster_ids = merge_similar(
            shingle_sets, group["known"].to_numpy(), self.percent
        )
        _, first_indices, inverse = np.unique(
            cluster_ids, return_index=True, return_inverse=True
        )
        roots = group.select(["doc_id", "label"]).take(first_indices[inverse])
        column_names = ["block", "doc_id", "label"]
        return pa.table(
            group.select(column_names).columns + roots.columns,
            [*column_names, "root", "root_label"],
        )

    def _pair(self, group: pa.Table) -> pa.Table:
        group, shingle_sets = _unpack_shingle_sets(group)
        doc_ids = group["doc_id"].to_numpy()
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        left, right, overlaps = np.fromiter(
            similar_pairs(shingle_sets, self.percent), (np.int32, 3)
        ).T
        similarities = overlaps / (sizes[left] + sizes[right] - overlaps)
        return pa.table(
            {
                "doc_id": doc_ids[left],
                "other_id": doc_ids[right],
                "similarity": similarities,
            }
        )
