"""Read and write scorer responses as JSON array files, with ``null`` elements for failed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.responses import parse_responses
from touchline.sources.folders import create_scratch_folder
from touchline.sources.inputs import read_input
from touchline.sources.schemas import RESPONSES

BATCHES_PER_FILE = 100


def write_response_files(
    responses: DataFrame, path: str, batches_per_file: int = BATCHES_PER_FILE
) -> None:
    """Write one JSON array file per batch id range, in batch order, to a new directory partitioned by ``file_no``."""
    elements_df = parse_responses(responses).selectExpr(
        f"(batch_id - pmod(batch_id, {batches_per_file})) div {batches_per_file} AS file_no",
        "struct(batch_id, if(is_object, response, 'null') AS json) AS element",
    )
    sorted_elements = F.sort_array(F.collect_list("element"))["json"]
    json_array = F.concat(F.lit("["), F.array_join(sorted_elements, ",\n"), F.lit("]"))
    files_df = elements_df.groupBy("file_no").agg(json_array.alias("value"))
    files_df.write.partitionBy("file_no").text(path)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per array element, including nulls, with its ``file_no``, ``position`` and ``response`` text.

    Files are read as text because Spark's JSON reader drops an entire array if it contains a null element. A malformed
    file raises an error.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_no = F.regexp_extract(
        "_metadata.file_path", r"/file_no=(-?\d+)/[^/]*$", 1
    ).try_cast("bigint")
    elements = F.from_json("value", "array<string>", {"mode": "FAILFAST"})
    return files_df.select(
        file_no.alias("file_no"), F.posexplode(elements).alias("position", "response")
    )


def response_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON array files, read them back, and summarize each element."""
    path = f"{create_scratch_folder(spark, 'responses')}/files"
    write_response_files(read_input(spark, data_dir, RESPONSES), path)
    return parse_responses(
        read_response_files(spark, path), ["ihc"], integer_status=True
    ).selectExpr(
        "file_no",
        "position",
        "response IS NULL AS is_null",
        "status_code",
        "bigint(coalesce(array_size(scores), 0)) AS score_rows",
        "coalesce(aggregate(scores.ihc, 0D, (total, ihc) -> total + coalesce(ihc, 0)), 0) AS ihc_total",
    )
