"""Strict JSON parsing and canonical JSON serialization."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.barrier import evaluate_once

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(("maxNestingDepth", "maxNumLen"), _NO_LIMIT)
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN_PATTERN = rf"{_STRING_PATTERN}|[\w.+-]++|\S"
# Matches a nested value, a number that is long or has an exponent, or a number under any key other than "amount".
_NEEDS_NORMALIZATION_PATTERN = (
    r'"\s*+:\s*+(?:[\[{]|[-\d.]{20}|[-\d.]++[eE])|"(?<!"amount")\s*+:\s*+[-\d]'
)
# Text shorter than this cannot contain a key that exceeds the parser's length limit.
_NORMALIZATION_THRESHOLD_BYTES = 10_000
UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an envelope
    ending with a sentinel field, which is only read if parsing reaches it. The sentinel is a hash of the
    text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"value":'), text, F.lit(',"seal":"'), sentinel, F.lit('"}')
    )
    parsed = F.from_json(envelope, "map<string, string>", _STRICT_JSON_OPTIONS)
    return F.try_element_at(F.map_values(parsed), F.lit(2)).eqNullSafe(sentinel)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text using ``schema``, returning null unless it is exactly one JSON object.

    Keys are case-sensitive, and duplicate keys take the last value. A ``variant`` field preserves
    its JSON type. The result is wrapped in ``evaluate_once``, so it must be used as a top-level column.
    """
    is_object = text.rlike(r"\A[ \t\r\n]*\{") & is_json(text)
    return evaluate_once(
        F.when(is_object, F.from_json(text, schema, _STRICT_JSON_OPTIONS))
    )


def normalize_json_object(
    text: Column, known_keys: Collection[str], string_keys: Collection[str] = ()
) -> Column:
    """Normalize JSON text so ``parse_json_object`` reads it exactly, regardless of nesting depth or number size.

    Spark's parser rejects deep nesting and long numbers, and parses some numbers as doubles.
    The few inputs that could be affected are rewritten as a flat object, or null if they are not an object.
    Keys not in ``known_keys`` become ``?``. For ``string_keys``, a number or nested value becomes
    a string of its original tokens. For other keys, a nested value becomes an empty array, and a number is
    truncated without changing how it rounds to cents or whether it is a whole number of cents.
    The result must be used as a top-level column.
    """

    def normalize_member(tokens: Column) -> Column:
        key = F.from_json(F.concat(F.lit("["), tokens[0], F.lit("]")), "array<string>")[
            0
        ]
        raw_value = F.array_join(F.slice(tokens, 3, F.size(tokens)), "")
        value = (
            F.when(raw_value.rlike(r'\A["tfn]'), raw_value)
            .when(
                key.isin(*sorted(string_keys)),
                F.format_string('"%s"', F.regexp_replace(raw_value, r'["\\]', r"\\$0")),
            )
            .when(F.size(tokens) > 3, "[]")
            .otherwise(_truncate_number(tokens[2]))
        )
        return F.when(
            key.isin(*known_keys), F.concat(tokens[0], tokens[1], value)
        ).otherwise('"?":0')

    def flatten_object(tokens: Column) -> Column:
        return F.format_string(
            "{%s}",
            F.array_join(
                F.transform(_split_object_members(tokens), normalize_member), ","
            ),
        )

    is_simple = (F.octet_length(text) < _NORMALIZATION_THRESHOLD_BYTES) & ~text.rlike(
        _NEEDS_NORMALIZATION_PATTERN
    )
    normalized = _let(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), flatten_object
    )
    return evaluate_once(
        F.when(is_simple, text).when(_is_object_of_any_size(text), normalized)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def _is_object_of_any_size(text: Column) -> Column:
    """Check whether the text is exactly one JSON object of any size.

    Like ``is_json``, but the parser skips over the value. Only a single value is valid in both envelopes.
    """
    sentinel = F.xxhash64(text).cast("string")
    stripped_text = F.regexp_replace(text, _STRING_PATTERN, '""')
    valid_as_member, valid_as_element = (
        F.from_json(
            F.format_string(envelope, stripped_text, sentinel),
            "seal string",
            _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
        )["seal"]
        == sentinel
        for envelope in ('{"value":%s,"seal":"%s"}', '{"value":[%s],"seal":"%s"}')
    )
    return text.rlike(r"\A[ \t\r\n]*\{") & valid_as_member & valid_as_element


def _split_object_members(tokens: Column) -> Column:
    """Split the tokens of a well-formed JSON object into one token array per member."""

    def scan_token(state: Column, index: Column) -> Column:
        token, depth = tokens[index], state["depth"]
        ends = F.when(
            (depth == 1) & token.isin(",", "}"), F.array_append(state["ends"], index)
        ).otherwise(state["ends"])
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        return F.struct((depth + depth_delta).alias("depth"), ends.alias("ends"))

    def slice_members(state: Column) -> Column:
        ends = state["ends"]
        members = F.zip_with(
            ends,
            F.slice(ends, 2, F.size(ends)),
            lambda a, b: F.slice(tokens, a + 2, b - a - 1),
        )
        return F.filter(members, lambda member: F.array_size(member) > 0)

    initial_state = F.struct(F.lit(0).alias("depth"), F.array(F.lit(0)).alias("ends"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(tokens) - 1),
        initial_state,
        scan_token,
        slice_members,
    )


def _truncate_number(token: Column) -> Column:
    """Truncate a JSON number to three decimal places, setting the fourth to 1 if a nonzero digit was dropped.

    Very large numbers are capped at 19 integer digits, so they remain very large.
    """
    integer, fraction, exponent = (
        F.regexp_extract(token, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    magnitude = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )

    def to_decimal(point_pos: Column) -> Column:
        sticky_digit = F.substr(digits, point_pos + 4).rlike("[1-9]").cast("int")
        sign = F.when(token.startswith("-"), "-").otherwise("")
        return F.format_string(
            "%s0.%s%de%d", sign, F.left(digits, point_pos + 3), sticky_digit, point_pos
        ).cast("decimal(38,4)")

    return _let(
        F.least(F.greatest(magnitude, F.lit(-3)), F.lit(19)).cast("int"), to_decimal
    ).cast("string")


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def boolean_value(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def number_text(value: Column) -> Column:
    """Return a variant's value as a string if it is a JSON number, otherwise null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("string"),
    )


def canonical_json(fields: Iterable[Column]) -> Column:
    """Serialize fields in order as a compact JSON object, keeping nulls and using microsecond UTC timestamps."""
    return F.to_json(
        F.struct(*fields), UTC_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
    )
