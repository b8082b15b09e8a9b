"""Redaction and tokenization of secrets and identifiers before data is logged, archived or shared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.identity import device_token
from riskloom.functions.json_text import is_json
from riskloom.functions.redaction import (
    may_contain_sensitive_key,
    redact_json,
    redact_value,
)


def redact_fields(df: DataFrame) -> DataFrame:
    """Mask every column, struct field and map entry with a sensitive name, at any depth."""
    return df.select(
        *(
            redact_value(field.name, df[i], field.dataType).alias(field.name)
            for i, field in enumerate(df.schema)
        )
    )


def redact_bodies(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``parsed``, ``redacted_body`` and the sorted ``redacted_keys``.

    Non-JSON text cannot be redacted reliably, so it is discarded. Most bodies are JSON with no
    duplicate or sensitive keys; those pass through unchanged and are not sent to the Python UDF.
    """
    body = F.col("body")
    clean_flag = F.col("_clean")
    redacted = F.col("_masked")
    # Parsing to a variant fails on duplicate keys.
    is_clean = (
        ~may_contain_sensitive_key(body)
        & F.try_parse_json(body).isNotNull()
        & is_json(body)
    )
    return (
        requests.withColumn("_clean", F.coalesce(is_clean, F.lit(False)))
        .withColumn("_masked", redact_json(F.when(~clean_flag, body)))
        .withColumns(
            {
                "parsed": clean_flag | redacted.isNotNull(),
                "redacted_body": F.when(clean_flag, body).otherwise(redacted["text"]),
                "redacted_keys": F.coalesce(redacted["keys"], F.array()),
            }
        )
        .drop("body", "_clean", "_masked")
    )


def tokenize_devices(transactions: DataFrame, salt: str | int) -> DataFrame:
    """Replace ``device_id`` with a ``device_token``. Tokens match if and only if the ids match."""
    return transactions.withColumn(
        "device_token", device_token(salt, F.col("device_id"))
    ).drop("device_id")
