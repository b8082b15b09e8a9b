"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.tables import create_small_dataframe

SYLLABLES = "ba ko ri tu men sal vo ne dra pi lum ze ga fo wi".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  Two\twords \n",
    "It's they're we've I'm you'll he'd 'S ''s 'r 'l 'lL x's's",
    "naïve Straße ǅ İstanbul ΟΔΟΣ e\u0301 \u0301 日本語のテキスト 👩‍👩‍👧 ½ ٣",
    "no\u00a0break\u2003em\u3000wide\u0085next\x1cfile\x00nul\x0bv\x0cf",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|startoftext|",
    ".starts, with.a mark's, \x01 a\x01.b etc...,\u0301 ends in a letter",
    ",1234567890 3.14 -----------------=====   trailing   ",
]


def make_table(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).coalesce(3)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    return make_table(spark, "doc_id long, text string", enumerate(texts))


def make_edge_case_documents(
    spark: SparkSession, text: str, *extra_columns: str
) -> DataFrame:
    """Build documents with a duplicate row, a null id, null and empty text, and extra columns to test name collisions."""
    schema_ddl = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    return make_table(
        spark, schema_ddl, ((*row, *["extra"] * len(extra_columns)) for row in rows)
    )


def generate_words(count: int, seed: int, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def replace_words(words: list[str], positions, prefix: str = "x") -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
