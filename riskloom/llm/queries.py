"""Corpus queries over a folder of Parquet tables. Each query takes ``(spark, folder)``.

Each ``*_SQL`` constant is the DuckDB equivalent of the function that precedes it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import encode_documents
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.documents import WORD_PATTERN
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.language_id import fit_language_model, predict_languages
from riskloom.llm.line_dedup import drop_frequent_lines
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_store import TokenStore
from riskloom.llm.url_filter import UrlRule, filter_urls, label_pages_by_content
from riskloom.llm.vocabulary import resolve_tokenizer_path
from riskloom.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3
END_OF_DOCUMENT = 1
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    verdicts = apply_quality_rules(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, folder)
    held_out = _in_fold(1, 3)
    model = fit_language_model(
        docs.filter(~held_out), resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    return predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components, each identified by its minimum ``doc_id``.

    Two documents match if their 5-word shingle sets have a Jaccard similarity of at least 0.8.
    """
    return (
        JaccardJoin.of(read_corpus_table(spark, folder))
        .components()
        .select("doc_id", "n_shingles", "component_id")
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '{WORD_PATTERN}') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[n:n + 4], ' ') FOR n IN range(1, greatest(2, len(w) - 3))]) AS s
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. One fifth of the labels are ``held_out``."""
    docs = read_corpus_table(spark, folder)
    held_out = _in_fold(0, 5)
    scores = QualityClassifier.fit(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode documents with byte-level BPE and add SHA-256 digests of the token ids and decoded text."""
    return encode_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.tiktoken"), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document digests for verifying the BPE encode/decode round trip."""
    return encode_with_digests(read_corpus_table(spark, folder)).drop("token_ids")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus_table(spark, folder), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages = read_corpus_table(spark, folder, "pages")
    return filter_urls(pages, label_pages_by_content(pages), URL_RULES)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop boilerplate lines and return each document's line counts and a digest of its remaining text."""
    cleaned = drop_frequent_lines(read_corpus_table(spark, folder))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM (SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the amount of overlap and the matching item."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return flag_contamination(read_corpus_table(spark, folder), benchmark).drop(
        "row_key"
    )


def stored_token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's offset and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens") / "stream")
    store.write(
        read_corpus_table(spark, folder),
        resolve_tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT,
        by_word=True,
    )
    return store.read_documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
