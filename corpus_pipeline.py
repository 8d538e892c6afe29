"""Five-stage sequential pipeline that filters raw documents and packs them into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import Decontaminator, split_items
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.language_id import fit_language_model
from touchline.llm.piece_lattice import read_pieces
from touchline.llm.quality import fit_quality_model
from touchline.llm.queries import LANGUAGE_VOCABULARY, build_packing_plan
from touchline.llm.tables import read_table
from touchline.llm.tokenizing import vocabulary_path
from touchline.sources.folders import materialize

MIN_QUALITY = 0.5
MIN_LANGUAGE_CONFIDENCE = 0.5
MIN_LANGUAGE_PURITY = 2 / 3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels table and drop low-scoring documents. Keep all if there are no labels."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and keep texts that are at least two thirds in one known language.

    Texts with no letters are dropped. Mixed-language texts, gibberish and languages absent from the labels are also
    dropped, unless they are too short to detect. A document's own ``lang`` is optional and is not modified. If no
    document has a label, no language can be identified.
    """
    model = fit_language_model(docs, read_pieces(vocabulary_path(LANGUAGE_VOCABULARY)))
    return docs.where(
        model.is_known("text", MIN_LANGUAGE_CONFIDENCE, MIN_LANGUAGE_PURITY)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates, and deduplicate repeated rows."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return Decontaminator().decontaminate(
        docs, split_items(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every row in a training sequence; a null or empty text is just its end-of-document id."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared checkpoint directory.

    The filtering stages preserve all columns regardless of their names. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
