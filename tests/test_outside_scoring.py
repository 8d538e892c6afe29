"""Test batching, sending and archiving of external scoring requests."""

import io
import json
import os
import sys
import urllib.error
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark import cloudpickle
from tests.support import connect_duckdb, make_dataframe, to_sorted_tuples
from touchline.definitions import load_sql_definitions
from touchline.operators.responses import accepted_scores
from touchline.sources.schemas import RESPONSES
from touchline.sources.tables import Table

cloudpickle.register_pickle_by_value(sys.modules[__name__])
SUCCESS_RESPONSE = '{"statusCode": 200}'


@pytest.fixture(scope="module")
def records(awkward_dir) -> list[dict]:
    return (
        connect_duckdb(awkward_dir)
        .sql(load_sql_definitions()["customer_journeys"])
        .to_arrow_table()
        .to_pylist()
    )


def test_accepts_only_well_formed_json_with_success_status(spark):
    # The bodies are synthetic; some attempt JSON injection to escape the wrapper used for parsing.
    body = '{"statusCode": 200, "value": [{"conversion_id": "c", "session_id": "s", "ihc": 1}]}'
    valid = [
        body,
        body.replace("200", "200.0"),
        body.replace("200", "2.06e2"),
        f" {body}\n",
    ]
    suffixes = [
        '],"whole":true} junk',
        '],"more":[1',
        "]} junk",
        ',{"whole":true}]}',
        ",",
        f",{body}",
    ]
    invalid = [body + suffix for suffix in suffixes] + [
        f'1],"bodies":[{body}',
        f"[{body}]",
    ]
    invalid += [
        body.replace("200", status)
        for status in ('"200"', "200.5", "true", "1e400", "4294967496")
    ]
    responses = make_dataframe(
        spark,
        RESPONSES,
        [(batch_id, None, text) for batch_id, text in enumerate(valid + invalid)],
    )
    assert to_sorted_tuples(accepted_scores(responses)) == [
        (batch_id, "c", "s", 1.0) for batch_id in range(len(valid))
    ]


def read_recorded_calls(folder: Path) -> list[str]:
    return sorted(call_file.read_text() for call_file in folder.iterdir())
