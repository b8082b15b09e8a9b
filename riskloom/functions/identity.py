"""Deterministic ids and hashes, so that retried tasks produce the same keys."""

from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from riskloom.functions.json_text import canonical_json
from riskloom.schemas import PAYMENT

# UUID namespace for keys in the operational tables.
KEY_NAMESPACE = UUID("d4c1c96b-f9ba-49f0-8207-c7ae103c64ea")


def uuid5_column(name: Column, namespace: UUID = KEY_NAMESPACE) -> Column:
    """Return the version 5 UUID of a name (RFC 9562)."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        F.lit("-"),
        variant,
        digest.substr(18, 3),
        F.lit("-"),
        digest.substr(21, 12),
    )


def derive_id(
    record_type: str, source_key: Column, namespace: UUID = KEY_NAMESPACE
) -> Column:
    """Derive a deterministic id for the single ``record_type`` record associated with ``source_key``."""
    return uuid5_column(
        F.concat(F.lit(f"{record_type}:"), source_key.cast("string")), namespace
    )


def device_token(salt: str | int, device_id: Column) -> Column:
    """Pseudonymize a device id with a salted SHA-256 hash, preserving nulls."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), device_id), 256)


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def row_to_canonical_json(schema: StructType, format_key=str) -> Column:
    """Serialize a row as canonical JSON: sorted keys, decimals as strings. ``format_key`` maps field names to keys."""
    values = {
        format_key(field.name): (
            F.col(field.name).cast("string")
            if isinstance(field.dataType, DecimalType)
            else F.col(field.name)
        )
        for field in schema
    }
    return canonical_json(values[name].alias(name) for name in sorted(values))


def payload_hash() -> Column:
    """Return the SHA-256 of a payment's eleven typed values, so input formatting does not affect the hash."""
    return F.sha2(row_to_canonical_json(PAYMENT, camel_case), 256)
