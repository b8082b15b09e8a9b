"""Column expressions and DataFrame helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<id: long, hash: long>"
# Replaces a null id in a row key, so that null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Return a non-null key that sorts rows by id and distinguishes texts with a null or duplicate id."""
    # Cast to the type the key has when read back. Otherwise a join would cast it and lose its partitioning.
    return (
        F.struct(F.coalesce(doc_id(), F.lit(NULL_ID_SENTINEL)), F.xxhash64("text"))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def filter_by_row_key(
    docs: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys_df``, deduplicated by key if ``once`` is set."""
    keyed_df = docs.select(row_key(), F.struct("*").alias("row"))
    matched_df = keyed_df.join(keys_df.select("row_key"), "row_key", "left_semi")
    return (matched_df.dropDuplicates(["row_key"]) if once else matched_df).select(
        "row.*"
    )


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but Spark deletes the shuffle files as soon as the table is written.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all of them.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
