"""Tests for valid JSON with extreme depth, length or numeric values. All data, including secrets, is synthetic."""

from riskloom.operators.privacy import redact_bodies
from tests.builders import collect_column, lines, make_requests, make_table


def make_nested_json(depth: int, inner: str = "1") -> str:
    return '[{"k":' * depth + inner + "}]" * depth


def test_redacts_secrets_at_any_depth(spark):
    nested_json = make_nested_json(
        20_000, '{"a": [], "PIN": {"cvv": 1}, "b": [1.50, {}], "a": null}'
    )
    malformed_bodies = [
        nested_json[:-1],
        nested_json + "]",
        *(
            make_nested_json(20_000, inner)
            for inner in ("[1,]", "[1 2]", "{1:2}", "[}", "NaN")
        ),
    ]
    redacted_df = redact_bodies(
        make_table(
            spark, "score_requests", make_requests(nested_json, *malformed_bodies)
        )
    )
    expected = make_nested_json(20_000, '{"a":null,"PIN":"[REDACTED]","b":[1.50,{}]}')
    assert collect_column(redacted_df, "redacted_body", "request_id") == [
        expected,
        *[None] * len(malformed_bodies),
    ]
