"""Tests for replaying quarantined records with lenient parsing rules."""

import json
import re

from nestmill.plans.replay import quarantine_replay
from tests import json_model as model
from tests.inputs import Inputs, assert_rows, write_tables
from tests.test_jobs import MARCH_START
from tests.test_recovery import stopped_before_commit_of
from tests.test_warehouse import reopen_warehouse


def pay(value):
    return model.to_pay(value.replace(",", "") if isinstance(value, str) else value)


LENIENT_PARSERS = {
    "gender": lambda value: model.text(value).rstrip(" "),
    "minimum": pay,
    "maximum": pay,
    "humidity": lambda value: model.to_int(
        re.sub(r"\.[0-9]+", "", model.text(value), count=1)
    ),
}


def expected_replay_outcomes(inputs):
    records_by_kind = {
        "person": inputs.persons,
        "posting": inputs.postings,
        "observation": inputs.observations,
    }
    for kind, records in records_by_kind.items():
        for record in records:
            reparsed = {
                name: LENIENT_PARSERS[name](value)
                for name, value in record.misfits.items()
                if name in LENIENT_PARSERS
            }
            invalid_fields = ",".join(
                sorted(name for name in record.misfits if reparsed.get(name) is None)
            )
            outcome = (
                "quarantined"
                if invalid_fields
                else "replayed" if reparsed else "loaded"
            )
            values = (
                None if invalid_fields else (record | reparsed).get(name)
                for name in LENIENT_PARSERS
            )
            row_id = record.get("line_id", record.get("response_id"))
            yield kind, row_id, record.pos, outcome, invalid_fields or None, *values, record.get(
                "captured_at"
            )


def test_replay_recovers_records_exactly_once_after_failure(
    spark, inputs, warehouse, tmp_path
):
    def with_extra_response(table, body):
        return [
            *inputs.table(table),
            {
                "response_id": 10**15,
                "response": json.dumps(body),
                "captured_at": MARCH_START,
            },
        ]

    postings = [
        {"minimum": "52,000.9"},
        {"maximum": "1,0", "start_date": 1, "end_date": 2},
        {"minimum": ["1,0"]},
    ]
    readings = [
        {"main": {"humidity": value}}
        for value in (55.75, 55.0, " -0.5 ", "5.5.5", "damp")
    ]
    folder = write_tables(
        tmp_path,
        people_lines=inputs.table("people_lines"),
        job_responses=with_extra_response("job_responses", postings),
        weather_responses=with_extra_response(
            "weather_responses", {"list": [*readings, {"id": 5.0, **readings[0]}]}
        ),
    )
    with stopped_before_commit_of("postings_quarantine", skip=1):
        quarantine_replay(spark, folder, warehouse)
    expected = list(expected_replay_outcomes(Inputs(folder)))
    for _ in range(2):
        assert_rows(
            quarantine_replay(spark, folder, reopen_warehouse(warehouse)), expected
        )
