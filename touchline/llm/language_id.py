"""Language identification using unigram language models over a fixed, public subword vocabulary.

Each language has its own probability for every subword piece, learned by expectation maximisation (EM). A text's
likelihood is the sum over all of its segmentations. Pieces never cross word boundaries, so that sum factorises over
words and is computed once per distinct word in a batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import sanitize_utf8, rebatch_by_text_size, make_text_udf
from touchline.llm.piece_lattice import LOG_ZERO, PieceTrie, split_into_words
from touchline.llm.resident import resident
from touchline.llm.words import Words
from touchline.sources.folders import materialize

UNDETERMINED = "und"

_SCORING_SLICE_BYTES = 2**20
_UNIFORM_SMOOTHING_WEIGHT = 1e-3
# A word is foreign to a language if another model's likelihood is higher by more than this factor.
_FOREIGN_ODDS = 3
# Bytes added to the purity denominator as smoothing, since a few words are too little evidence to reject a text.
_GRANTED_BYTES = 40


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct word, and the inverse indices for all words."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(inverse))
    return unique_idx, inverse


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SCORING_SLICE_BYTES):
        for language, rows in _split_by_language(batch):
            words = split_into_words(rows["text"])
            unique_idx, inverse = _deduplicate_words(words)
            spans = zip(
                words.starts[unique_idx].tolist(),
                words.ends[unique_idx].tolist(),
                strict=True,
            )
            unique_words = pa.array(
                [words.raw[start:end] for start, end in spans], pa.binary()
            )
            languages = np.full(len(unique_idx), language, np.int32)
            yield pa.record_batch(
                {
                    "language": languages,
                    "word": unique_words,
                    "count": np.bincount(inverse),
                }
            )


@dataclass(frozen=True)
class LanguageModel:
    """Piece log-probabilities and a log prior for each language. Model size is independent of corpus size."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...] = field(repr=False)
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def predictions(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            words = split_into_words(texts.filter(has_letter))
            unique_idx, inverse = _deduplicate_words(words)
            word_scores = resident(PieceTrie, self.pieces).log_likelihoods(
                words, unique_idx, self.log_probabilities
            )
            sums = [
                np.add.reduceat(column.astype(float)[inverse], words.bounds[:-1])
                for column in word_scores.T
            ]
            log_joint = np.column_stack(sums) + self.log_priors
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed on the full text without truncation.

        The result is ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties
        resolve to the language that sorts first.
        """
        return make_text_udf(
            self.predictions, "lang_pred string, score double", _SCORING_SLICE_BYTES
        )(text)

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, keeping all rows including duplicates.

        Requires no shuffle. Empty input produces empty output.
        """
        prediction = self.predict(text_column)
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def purities(self, texts: pa.Array) -> pa.Array:
        """Return each text's top-language posterior and purity, the fraction of bytes in words of that language."""
        scores, purity = np.zeros((2, len(texts)))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            words = split_into_words(texts.filter(has_letter))
            unique_idx, inverse = _deduplicate_words(words)
            models = np.hstack(
                [
                    self.log_probabilities,
                    _smoothed_log_probabilities(np.ones((len(self.pieces) + 1, 1))),
                ]
            )
            word_scores = resident(PieceTrie, self.pieces).log_likelihoods(
                words, unique_idx, models
            )
            word_sizes = (words.ends - words.starts + 1)[unique_idx, None]
            is_foreign = word_scores.max(axis=1, keepdims=True) - word_scores[
                :, :-1
            ] > np.log(_FOREIGN_ODDS)

            def sum_by_text(values: np.ndarray) -> np.ndarray:
                sums = [
                    np.add.reduceat(column.astype(float)[inverse], words.bounds[:-1])
                    for column in values.T
                ]
                return np.column_stack(sums)

            log_joint = sum_by_text(word_scores[:, :-1]) + self.log_priors
            foreign_ratio = sum_by_text(is_foreign * word_sizes) / (
                sum_by_text(word_sizes) + _GRANTED_BYTES
            )
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            purity[has_letter] = (
                1 - foreign_ratio[np.arange(len(log_joint)), log_joint.argmax(axis=1)]
            )
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array(purity)], ["score", "purity"]
        )

    def is_known(
        self, text: Column | str, min_score: float, min_purity: float
    ) -> Column:
        """Check whether a text is in a single known language. Null texts and texts without letters are not.

        The posterior approaches 1 for any long text, so a purity threshold is also required. A word lowers purity if
        it is more likely under another language (mixed-language text) or under the uniform baseline model (gibberish
        and languages not seen in training).
        """

        def meets_thresholds(texts: pa.Array) -> pa.Array:
            scores, purity = self.purities(texts).flatten()
            return pc.and_(
                pc.greater_equal(scores, min_score),
                pc.greater_equal(purity, min_purity),
            )

        return make_text_udf(meets_thresholds, "boolean", _SCORING_SLICE_BYTES)(text)

    def _expect(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _split_by_language(batch):
                log_probs = np.ascontiguousarray(self.log_probabilities[:, language])
                words = Words.scan(rows["word"])
                weights = rows["count"].to_numpy()
                counts = resident(PieceTrie, self.pieces).expected_counts(
                    words, weights, log_probs
                )
                ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": np.full(len(ids), language),
                        "piece": ids,
                        "count": counts[ids],
                    }
                )

    def improved(self, word_counts: DataFrame) -> "LanguageModel":
        """Run one EM step on rows of ``language``, ``word`` and ``count``, and return the updated model."""
        expected_counts = word_counts.mapInArrow(
            self._expect, "language long, piece long, count double"
        )
        totals = (
            expected_counts.groupBy("piece", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(self.log_probabilities.shape)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()
        return replace(self, log_probabilities=_smoothed_log_probabilities(counts))


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    log_probs = np.log(
        (1 - _UNIFORM_SMOOTHING_WEIGHT) * probs
        + _UNIFORM_SMOOTHING_WEIGHT / (len(counts) - 1)
    ).astype(np.float32)
    log_probs[0] = LOG_ZERO
    return log_probs


def fit_language_model(
    docs: DataFrame,
    pieces: tuple[bytes, ...],
    language_column: str = "lang",
    text_column: str = "text",
    examples_per_language: int = 2000,
    steps: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for each language in ``docs``, running ``steps`` EM iterations from a uniform start.

    Priors are estimated from all rows. Piece probabilities are fitted on a deduplicated, hash-based sample of about
    ``examples_per_language`` full texts per language, or all of them if there are fewer. Rows with a null language,
    a null text or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.select(
        sanitize_utf8(language_column).alias("name"),
        sanitize_utf8(text_column).alias("text"),
    )
    labelled = labelled.where(F.col("name").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct_count = F.approx_count_distinct(F.xxhash64("text"))
    stats = sorted(
        labelled.groupBy("name")
        .agg(F.count("*").alias("rows"), distinct_count.alias("texts"))
        .collect()
    )
    row_counts = np.array([stat.rows for stat in stats], float)
    uniform = _smoothed_log_probabilities(np.ones((len(pieces) + 1, len(stats))))
    model = LanguageModel(
        tuple(stat.name for stat in stats),
        pieces,
        uniform,
        np.log(row_counts / row_counts.sum()),
    )
    if not stats:
        return model
    language_idx = (
        F.array_position(F.lit(list(model.languages)), F.col("name")) - 1
    ).cast("int")
    sample_fraction = F.get(
        F.lit([examples_per_language / stat.texts for stat in stats]), language_idx
    )
    word_counts = materialize(
        labelled.where(F.xxhash64("text") / 2.0**64 + 0.5 <= sample_fraction)
        .select(language_idx.alias("language"), "text")
        .distinct()
        .mapInArrow(_count_words, "language int, word binary, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("language", F.length("word"))
    )
    for _ in range(steps):
        model = model.improved(word_counts)
    return model
