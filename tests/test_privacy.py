"""All secrets and malformed payloads in this file are synthetic test data."""

import json
from datetime import UTC
from decimal import Decimal

from riskloom.functions.redaction import MASK, SENSITIVE_KEYS
from riskloom.operators.privacy import redact_bodies, redact_fields
from riskloom.queries.reference import redact_request_bodies, redact_service_logs
from riskloom.sources.tables import read_table
from tests.builders import collect_column, collect_by_key, make_requests, make_table
from tests.comparison import collect_rows


def mask_sensitive_keys(value, masked_keys: list):
    if isinstance(value, list):
        return [mask_sensitive_keys(item, masked_keys) for item in value]
    if not isinstance(value, dict):
        return value
    masked_keys += [key.lower() for key in value if key.lower() in SENSITIVE_KEYS]
    return {
        key: (
            MASK
            if key.lower() in SENSITIVE_KEYS
            else mask_sensitive_keys(item, masked_keys)
        )
        for key, item in value.items()
    }


def parse_json_exact(text: str):
    return json.loads(text, parse_float=Decimal, parse_constant=int)


def assert_redacted(body: str | None, result: dict) -> None:
    try:
        original = parse_json_exact(body or "")
    except ValueError:
        assert (result["parsed"], result["redacted_body"], result["redacted_keys"]) == (
            False,
            None,
            [],
        )
        return
    masked_keys = []
    assert result["parsed"]
    assert parse_json_exact(result["redacted_body"]) == mask_sensitive_keys(
        original, masked_keys
    )
    assert result["redacted_keys"] == sorted(masked_keys)


def test_redact_bodies_masks_nested_secrets_and_preserves_other_values(spark):
    bodies = [
        '{"amount": 5, "TOKEN": null, "card": {"Card_Number": "fake-1", "cvv": 0}}',
        '[[{"secret": {"pin": "fake-2"}}, {"pin": 1}, {"pin": [2]}], {"tokens": 2}]',
        '{"\\u0070assword": "fake-3", "memo": "the word \\"password\\" is text", "empty": {}, "none": []}',
        '{"a": {"pin": "fake-4"}, "a": 1, "exact": 0.12345678901234567890123, "huge": 1e400, "é": "😀\\ud800"}',
        "[" * 300 + '{"cvv": "fake-5"}' + "]" * 300,
        '{"plain": true}',
        "null",
        '"token"',
        '{"token": "fake-6"',
        '{"a": 1} trailing fake-7',
        '{"a": NaN}',
        "",
        None,
    ]
    results = collect_by_key(
        redact_bodies(make_table(spark, "score_requests", make_requests(*bodies))),
        "request_id",
    )
    for request_id, body in enumerate(bodies, 1):
        assert_redacted(body, results[request_id])
        assert "fake" not in (results[request_id]["redacted_body"] or "")


def test_redact_bodies_keeps_last_value_for_duplicate_keys(spark):
    redacted_df = redact_bodies(
        make_table(
            spark, "score_requests", make_requests('{"x": {"a": "dropped", "a": 2}}')
        )
    )
    assert collect_column(redacted_df, "redacted_body", "request_id") == [
        '{"x":{"a":2}}'
    ]


def test_every_stored_request_is_redacted(spark, medium_tables):
    results = collect_by_key(redact_request_bodies(spark, medium_tables), "request_id")
    requests = collect_rows(read_table(spark, medium_tables, "score_requests"))
    assert len(results) == len(requests)
    for request in requests:
        assert_redacted(request["body"], results[request["request_id"]])


def test_typed_columns_are_masked_by_name(spark):
    df = spark.sql(
        """SELECT 5 AS amount, 7 AS Token, named_struct('card_number', 4, 'brand', 'plain') AS card,
            array(named_struct('headers', map('Authorization', 'fake', 'accept', 'json'))) AS hops,
            map('pin', 1234, 'tries', 3) AS counts, CAST(null AS struct<cvv: int>) AS absent"""
    )
    assert redact_fields(df).first().asDict(recursive=True) == {
        "amount": 5,
        "Token": MASK,
        "card": {"card_number": MASK, "brand": "plain"},
        "hops": [{"headers": {"Authorization": MASK, "accept": "json"}}],
        "counts": {"pin": None, "tries": 3},
        "absent": None,
    }


def test_redact_service_logs_masks_only_sensitive_fields(spark, small_tables):
    def mask_secrets(value):
        if isinstance(value, list):
            return list(map(mask_secrets, value))
        if not isinstance(value, dict):
            return value
        if (value.get("key") or "").lower() in SENSITIVE_KEYS:
            return value | {"value": MASK}
        return {
            name: MASK if name in SENSITIVE_KEYS else mask_secrets(item)
            for name, item in value.items()
        }

    logs = collect_by_key(read_table(spark, small_tables, "service_logs"), "log_id")
    expected = {
        id: mask_secrets(row) | {"logged_at": row["logged_at"].replace(tzinfo=UTC)}
        for id, row in logs.items()
    }
    assert (
        collect_by_key(redact_service_logs(spark, small_tables), "log_id") == expected
    )
