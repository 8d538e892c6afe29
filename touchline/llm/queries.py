"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import Decontaminator, split_items
from touchline.llm.html_text import LineBlockExtractor
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.language_id import fit_language_model
from touchline.llm.packing import tokenize_and_split, pack_pieces
from touchline.llm.piece_lattice import read_pieces
from touchline.llm.quality import fit_quality_model
from touchline.llm.tables import read_table
from touchline.llm.tokenizing import TextEncoder, vocabulary_path
from touchline.llm.top_k import quantize, top_k_by_inner_product
from touchline.llm.url_filter import ALLOW, BLOCK, classify_urls

LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
QUERY_SAMPLE_INTERVAL = 50
URL_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)
# Tracking, adult, gambling and spam sites, under each of the example domains.
BLOCKED_SITES = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC-32 of its id cast to a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece a training sequence and offset, replacing its token ids with a checksum."""
    encoder = TextEncoder.from_file(vocabulary_path(TRAINING_TOKENIZER))
    pieces = tokenize_and_split(docs, encoder, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(
        docs.where(~F.col("held_out")),
        read_pieces(vocabulary_path(LANGUAGE_VOCABULARY)),
    )
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One of three folds is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~in_fold(1, 3))
    )
    return model.classify(docs).select("doc_id", "held_out", "score", "predicted")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = LineBlockExtractor().extract(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding")
    )
    return top_k_by_inner_product(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to ``BLOCKED_SITES`` when no rule matches."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    block_list = spark.createDataFrame(pa.table({"host": BLOCKED_SITES}))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules, block_list).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and leaked item."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return Decontaminator().leaks(read_table(spark, data_dir, "documents"), items)
