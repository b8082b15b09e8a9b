"""Five-stage pipeline that converts raw documents to token ids for language-model training.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last returns only the five ``documents`` columns.
Rows with a null or duplicate id are evaluated on their own text, a null ``lang`` or ``source`` is
passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.documents import (
    DOCUMENT_COLUMNS,
    filter_by_row_key,
    materialize_with_shuffle_cleanup,
)
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.line_dedup import drop_frequent_lines
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.queries import encode_with_digests, read_corpus_table
from riskloom.session import build_session


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or calibrated rules, including those with null or empty text."""
    quality_results = apply_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_row_key(
        docs.select(*DOCUMENT_COLUMNS), quality_results.filter("kept")
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that appear in ten or more documents and recompute ``n_chars``.

    All rows are preserved. Text that is null or has all its lines removed becomes an empty string.
    """
    cleaned_docs = drop_frequent_lines(docs, carry=("lang", "source"))
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Documents with no words never match."""
    representatives = JaccardJoin.of(docs).components().filter("is_first")
    return filter_by_row_key(docs.select(*DOCUMENT_COLUMNS), representatives, once=True)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Documents with null or empty text are kept."""
    contamination_flags = flag_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return filter_by_row_key(
        docs.select(*DOCUMENT_COLUMNS), contamination_flags.filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE ids, token count and round-trip digests. Null or empty text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", remove_low_quality),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
