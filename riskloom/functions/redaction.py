"""Redaction of sensitive values by key name, in arbitrary JSON text and typed nested columns."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lowercase keys whose values are redacted, and the replacement text.
SENSITIVE_KEYS = (
    "account_number",
    "authorization",
    "card_number",
    "cvv",
    "database_url",
    "password",
    "pin",
    "secret",
    "token",
)
MASK = "[REDACTED]"
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def redact_value(name: str, value: Column, data_type: DataType) -> Column:
    """Mask a column if its name is sensitive; otherwise mask its sensitive struct fields and map entries.

    Map values share a single type, so sensitive values become null unless the value type is string.
    A struct with only ``key`` and ``value`` fields is treated as a map entry.
    """
    if name.lower() in SENSITIVE_KEYS:
        # Make the mask nullable because Arrow rejects a non-nullable field inside a null struct.
        return F.nullif(F.lit(MASK), F.lit(""))
    if isinstance(data_type, StructType) and data_type.names == ["key", "value"]:
        masked = _redact_entry(
            value["key"], value["value"], data_type["value"].dataType
        )
        return F.when(
            value.isNotNull(),
            F.struct(value["key"].alias("key"), masked.alias("value")),
        )
    if isinstance(data_type, StructType):
        fields = (
            redact_value(f.name, value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: redact_value("", item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda key, item: _redact_entry(key, item, data_type.valueType)
        )
    return value


def _redact_entry(key: Column, value: Column, data_type: DataType) -> Column:
    mask = MASK if isinstance(data_type, StringType) else None
    return F.when(F.lower(key.cast("string")).isin(*SENSITIVE_KEYS), mask).otherwise(
        redact_value("", value, data_type)
    )


def may_contain_sensitive_key(text: Column) -> Column:
    """Check whether JSON text may contain a sensitive key, either literal or Unicode-escaped."""
    return text.rlike(rf'(?iu)"(?:{"|".join(SENSITIVE_KEYS)})"|\\u(?:00[4-7]|212a)')


def redact_json(text: Column) -> Column:
    """Return a struct of the redacted ``text`` and the masked ``keys``, or null for invalid JSON.

    JSON of unknown depth has no Spark schema to traverse, so this runs as a Python UDF over Arrow batches.
    """
    result_type = pa.struct([("text", pa.string()), ("keys", pa.list_(pa.string()))])

    @F.arrow_udf("struct<text: string, keys: array<string>>")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _redact_text(text) or None for text in texts.to_pylist()],
            result_type,
        )

    return redact(text)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(text: str):
    """Parse JSON of any nesting depth, preserving each number's original text as bytes."""
    decoder = json.JSONDecoder(
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_json_constant,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_json_iteratively(text, decoder)


def _parse_json_iteratively(text: str, decoder: json.JSONDecoder):
    pos = _WHITESPACE_PATTERN.match(text).end()

    def consume(token: str, required: bool = False) -> bool:
        nonlocal pos
        if text.startswith(token, pos):
            pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
            return True
        if required:
            raise ValueError(f"Expected {token} at {pos}")
        return False

    def parse_scalar(expected_prefix: str = ""):
        nonlocal pos
        if not text.startswith(expected_prefix, pos):
            raise ValueError(f"Expected {expected_prefix} at {pos}")
        value, end = decoder.raw_decode(text, pos)
        pos = _WHITESPACE_PATTERN.match(text, end).end()
        return value

    root = []
    stack = [root]
    while True:
        if isinstance(parent := stack[-1], dict):
            key = parse_scalar('"')
            consume(":", required=True)
        value = [] if consume("[") else {} if consume("{") else parse_scalar()
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if isinstance(value, list | dict):
            stack.append(value)
        while len(stack) > 1 and consume("}" if isinstance(stack[-1], dict) else "]"):
            stack.pop()
        if len(stack) == 1:
            if pos < len(text):
                raise ValueError(f"Expected the end at {pos}")
            return root[0]
        if stack[-1] is not value:
            consume(",", required=True)


def _redact_text(text: str) -> tuple[str, list[str]] | None:
    # Bytes on the stack are already serialized and are written verbatim, so numbers keep full precision.
    try:
        stack = [_parse_json(text)]
    except ValueError:
        return None
    output_parts, masked_keys = [], []
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            members = []
            for key, member in value.items():
                if key.lower() in SENSITIVE_KEYS:
                    masked_keys.append(key.lower())
                    member = MASK
                members += [b",", key, b":", member]
            stack += reversed([b"{", *members[1:], b"}"])
        elif isinstance(value, list):
            items = [part for item in value for part in (b",", item)]
            stack += reversed([b"[", *items[1:], b"]"])
        else:
            output_parts.append(
                value.decode() if isinstance(value, bytes) else json.dumps(value)
            )
    return "".join(output_parts), sorted(masked_keys)
