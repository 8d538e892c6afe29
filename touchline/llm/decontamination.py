"""Detect benchmark contamination in training documents with passage-level BM25 retrieval and n-gram overlap checks."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.bm25 import Bm25Index, CollectionStats
from touchline.llm.frames import (
    get_broadcast_limit,
    bucket,
    select_id_and_text,
    materialize_and_measure,
    rebatch_by_text_size,
    make_text_udf,
)
from touchline.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    counts_to_offsets,
    ngram_hashes,
    run_start_mask,
    sorted_distinct,
)
from touchline.sources.folders import materialize, materialize_with_aggregates

LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)

# An index uses under 64 bytes per word, and a word plus its separator is at least 2 bytes of text.
_INDEX_BYTES_PER_TEXT_BYTE = 32
# Unicode spaces, dashes and quotation marks, which often vary between copies of the same text.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}]"


def split_items(
    items: DataFrame, text_column: str = "text", answer_fraction: float = 0.25
) -> DataFrame:
    """Split free-text benchmark items into a ``question`` (leading words) and an ``answer`` (trailing words)."""
    words = F.regexp_extract_all(text_column, F.lit(r"\S+"), 0)
    question_length = F.array_size(words) - F.floor(
        F.array_size(words) * answer_fraction
    ).cast("int")
    parts = {
        "question": F.slice(words, 1, question_length),
        "answer": F.slice(words, question_length + 1, F.array_size(words)),
    }
    return items.withColumns(
        {name: F.array_join(part, " ") for name, part in parts.items()}
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.scan(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        LETTERS_AND_DIGITS,
    )


def _hash_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = _tokenize(texts.combine_chunks())
    hashes = words.hashes()
    return [hashes[start:stop] for start, stop in pairwise(words.bounds)]


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark items leaked into documents, ignoring case, punctuation and whitespace.

    Attributes:
        term_words: N-gram size of the index terms, in words. Phrases are more selective than single words.
        min_score: Retrieval threshold for a passage, as a fraction of the item's BM25 score against itself. If a
            matching word sequence could score lower, the item's threshold drops to its lowest-scoring sequence.
        run_words: N-gram size for measuring overlap, which counts the words of an item, question or answer covered by
            matching n-grams. Shorter texts must match in full.
        min_overlap: Minimum fraction of overlapping words for an item, question or answer to match. An item is leaked
            if it matches as a whole, or if both its question and its answer match.
        telling_words: Number of consecutive words from anywhere in an item that count as a leak regardless of the
            overlap fraction. This many overlapping words also suffice in a matched question or answer, or in a copy
            of the whole item with one word substituted.
    """

    term_words: int = 3
    min_score: float = 0.15
    run_words: int = 8
    min_overlap: float = 0.5
    telling_words: int = 13

    def __post_init__(self):
        if (
            min(self.term_words, self.run_words, self.telling_words) < 1
            or min(self.min_score, self.min_overlap) <= 0
        ):
            raise ValueError("Sizes and thresholds must be positive.")

    def leaks(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return one ``LEAKS_SCHEMA`` row per document and leaked item (``item_id``, ``question``, ``answer``).

        Every passage of every document is used as a query. Passages overlap so that any item fits entirely in one, and
        the metrics come from the passage with the most overlap. Documents are not shuffled. If the items exceed the
        session's broadcast limit, they are hash-partitioned into index shards, each matched against all documents.
        Term weights and passage length are computed over all items, so sharding does not affect the results.

        Null and empty texts never match. A missing question or answer has a null overlap and is not required to match,
        and items shorter than ``term_words`` words cannot be detected. Identical items with different ids are all
        reported. Duplicate item rows count once, while duplicate documents produce duplicate rows. Null ids are passed
        through, other columns are ignored, and the result is empty if either input is empty.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        shard_results = []
        for matcher, is_last in self._matchers(items):
            leaks = texts.mapInArrow(matcher.find, from_arrow_schema(LEAKS_SCHEMA))
            shard_results.append(leaks if is_last else materialize(leaks))
        return reduce(DataFrame.union, shard_results)

    def decontaminate(
        self, docs: DataFrame, items: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Drop rows whose text has ``leaks``, keeping all columns. Rows are filtered independently, without a join."""
        for matcher, is_last in self._matchers(items):
            clean_docs = docs.where(
                make_text_udf(matcher.clean, "boolean")(text_column)
            )
            docs = clean_docs if is_last else materialize(clean_docs)
        return docs

    def _matchers(self, items: DataFrame) -> Iterator[tuple["_Matcher", bool]]:
        """Yield ``(matcher, is_last)`` for each shard of the items, holding one index in memory at a time."""
        items = items.selectExpr(
            "bigint(item_id)", "string(question)", "string(answer)"
        ).distinct()
        items, text_bytes = materialize_and_measure(
            items, F.octet_length(F.concat_ws(" ", "question", "answer")) + 1
        )
        num_shards = max(
            math.ceil(
                text_bytes
                * _INDEX_BYTES_PER_TEXT_BYTE
                / max(get_broadcast_limit(items), 2**12)
            ),
            1,
        )
        items = items.withColumn("shard", bucket(num_shards, *items.columns))
        terms = make_text_udf(self._terms, "array<long>")(
            F.concat_ws(" ", "question", "answer")
        )
        num_terms = F.array_size("terms")
        terms, (num_items, total_terms, max_terms) = materialize_with_aggregates(
            items.select("shard", terms.alias("terms")),
            F.count_if(num_terms > 0),
            F.sum(num_terms),
            F.max(num_terms),
        )
        doc_freqs = materialize(
            terms.select("shard", F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("holders"), F.collect_set("shard").alias("shards"))
        )
        mean_length, stride = (
            (total_terms / num_items, max_terms + self.term_words - 1)
            if num_items
            else (0, 1)
        )
        for shard_id in range(num_shards):
            shard_freqs = (
                doc_freqs.where(F.array_contains("shards", shard_id))
                .drop("shards")
                .toArrow()
            )
            order = np.argsort(shard_freqs["term"].to_numpy().view(np.uint64))
            statistics = CollectionStats(
                num_items, mean_length, shard_freqs["holders"].to_numpy()[order]
            )
            shard_items = items.where(F.col("shard") == shard_id).toArrow()
            yield _Matcher(
                self, shard_items, statistics, stride
            ), shard_id + 1 == num_shards

    def _terms(self, texts: pa.Array) -> pa.Array:
        """Return the term hashes of each text as signed 64-bit integers."""
        words = _tokenize(texts)
        terms, text_indices = words.ngrams(words.hashes(), self.term_words)
        offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), terms.view(np.int64))


class _Matcher:
    """Matches documents against the index of one item shard, using passages that start ``stride`` words apart."""

    def __init__(
        self,
        settings: Decontaminator,
        items: pa.Table,
        statistics: CollectionStats,
        stride: int,
    ):
        self._settings, self._stride = settings, stride
        rows = zip(
            items["item_id"].to_pylist(),
            *map(_hash_words, (items["question"], items["answer"])),
            strict=True,
        )
        self._items = [
            row for row in rows if len(row[1]) + len(row[2]) >= settings.term_words
        ]
        terms = [
            ngram_hashes(np.concatenate(parts), settings.term_words)
            for _, *parts in self._items
        ]
        run_terms = max(
            min(settings.run_words, settings.telling_words) - settings.term_words + 1, 1
        )
        self._index = None
        if terms:
            self._index = Bm25Index(
                terms,
                run_terms=run_terms,
                run_score=settings.min_score,
                statistics=statistics,
            )

    def find(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            doc_ids, matches = batch["doc_id"], self.verified(batch["text"])
            rows = [
                (doc_ids[text_idx].as_py(), self._items[item_idx][0], *metrics)
                for (text_idx, item_idx), metrics in matches.items()
            ]
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), schema=LEAKS_SCHEMA
                )

    def clean(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            ~np.isin(
                np.arange(len(texts)),
                [text_idx for text_idx, _ in self.verified(texts)],
            )
        )

    def verified(self, texts: pa.Array) -> dict[tuple[int, int], tuple]:
        """Return the score and overlaps of each verified leak, keyed by (text index, item index)."""
        best = {}
        for text_idx, passage, terms in self._passages(texts) if self._index else ():
            for item_idx, score in self._index.search(terms, self._settings.min_score):
                if (leak := self._verify(passage, item_idx)) and (
                    leak[0],
                    score,
                ) > best.get((text_idx, item_idx), (0, 0))[:2]:
                    best[text_idx, item_idx] = leak[0], score, *leak[1]
        return {key: metrics[1:] for key, metrics in best.items()}

    def _passages(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[int]]]:
        """Yield the text index, word hashes and indexed terms of each candidate passage.

        Passages whose score upper bound is below the threshold are pruned. This is the first step of WAND, vectorized
        over all passages in the batch.
        """
        index = self._index
        stride = self._stride
        words = _tokenize(texts)
        hashes = words.hashes()
        positions, terms = index.look_up(
            ngram_hashes(hashes, self._settings.term_words)
        )
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = (
            positions + self._settings.term_words <= words.bounds[text_indices + 1]
        )
        positions = positions[in_bounds]
        terms = terms[in_bounds]
        text_indices = text_indices[in_bounds]
        passage_offsets = counts_to_offsets(np.diff(words.bounds) // stride + 1)
        stride_indices = (positions - words.bounds[text_indices]) // stride
        pair_keys = (passage_offsets[text_indices] + stride_indices) * len(
            index.terms
        ) + terms
        pair_keys = sorted_distinct(
            np.concatenate(
                [pair_keys, pair_keys[stride_indices > 0] - len(index.terms)]
            )
        )
        passage_ids, terms = np.divmod(pair_keys, len(index.terms))
        offsets = np.append(
            np.flatnonzero(run_start_mask(passage_ids)), len(passage_ids)
        )
        for query_idx in np.flatnonzero(
            np.add.reduceat(index.ceilings[terms], offsets[:-1])
            >= self._settings.min_score
        ):
            passage_id = passage_ids[offsets[query_idx]]
            text_idx = int(np.searchsorted(passage_offsets, passage_id, "right")) - 1
            start = (
                words.bounds[text_idx]
                + (passage_id - passage_offsets[text_idx]) * stride
            )
            stop = min(start + 2 * stride, words.bounds[text_idx + 1])
            yield text_idx, hashes[start:stop], terms[
                offsets[query_idx] : offsets[query_idx + 1]
            ].tolist()

    def _verify(
        self, passage: np.ndarray, item_idx: int
    ) -> tuple[int, list[float | None]] | None:
        """Return the overlapping word count and the question and answer overlaps, or None if there is no leak."""
        settings = self._settings
        parts = self._items[item_idx][1:]
        counts = [
            _count_overlapping_words(part, passage, settings.run_words)
            for part in parts
        ]
        overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(counts, parts, strict=True)
        ]
        part_matches = [
            overlap is None or overlap >= settings.min_overlap for overlap in overlaps
        ]
        item_words = np.concatenate(parts)
        item_overlap_count = _count_overlapping_words(
            item_words, passage, settings.run_words
        )
        is_leak = (
            all(part_matches)
            or item_overlap_count / len(item_words) >= settings.min_overlap
            or max(compress(counts, part_matches), default=0) >= settings.telling_words
            or len(item_words) >= settings.telling_words
            and _count_overlapping_words(item_words, passage, settings.telling_words)
            > 0
            # In an item this short, one substitution in the middle leaves no matching n-gram on either side.
            or settings.telling_words < len(item_words) < 2 * settings.run_words
            and _has_near_copy(item_words, passage)
        )
        return (max(item_overlap_count, sum(counts)), overlaps) if is_leak else None


def _has_near_copy(item: np.ndarray, passage: np.ndarray) -> bool:
    """Return whether the passage contains the item with at most one word substituted."""
    return (
        len(passage) >= len(item)
        and (sliding_window_view(passage, len(item)) != item).sum(axis=1).min() <= 1
    )


def _count_overlapping_words(
    words: np.ndarray, passage: np.ndarray, ngram_size: int
) -> int:
    """Count the entries of ``words`` covered by n-grams that also occur in the passage."""
    size = min(ngram_size, len(words))
    if not size:
        return 0
    passage_ngrams = set(ngram_hashes(passage, size).tolist())
    starts = [
        start
        for start, ngram in enumerate(ngram_hashes(words, size).tolist())
        if ngram in passage_ngrams
    ]
    return sum(
        min(next_start - start, size)
        for start, next_start in pairwise([*starts, len(words)])
    )
