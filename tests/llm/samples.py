"""Synthetic text and small DataFrame helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_example_data_dir
from touchline.llm.tables import SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ri to mu sen ga no shi".split(),
    "ve": "vé lou ran che eau dit ière pa".split(),
    "zh": "жи ро ста ни ком ле ду ва".split(),
}


def generate_prose(seed: object, num_words: int, language: str = "ka") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def mutate_words(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    schema_ddl: str,
    rows: Iterable[Sequence],
    num_partitions: int = 2,
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def query_example_data(query: str, scale: str = "sf0.001") -> list[tuple]:
    """Run a DuckDB SQL query against the example corpus tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(
            f"{get_example_data_dir(scale)}/{name}.parquet"
        ).create_view(name)
    return connection.sql(query).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
