import hashlib

import pytest

import corpus_pipeline
from riskloom.llm.documents import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    replace_words,
    generate_words,
    generate_text,
    make_table,
    values,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved"
QUESTION = generate_text(20, 1_000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    make_table(spark, "doc_id long, quality int", [(0, 1)]).write.parquet(
        str(tables_dir / "labels.parquet")
    )
    make_table(spark, "item_id long, text string", [(0, QUESTION)]).write.parquet(
        str(tables_dir / "benchmark.parquet")
    )
    return str(tables_dir)


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = [generate_text(120, seed) for seed in range(10)]
    near_duplicate = replace_words(generate_words(120, 1), {60})
    texts_to_drop = [
        "too short",
        "spam " * 200,
        clean_texts[0],
        near_duplicate,
        f"{generate_text(90, 20)} {QUESTION}",
    ]
    texts = [f"{text}\n{FOOTER}" for text in clean_texts] + texts_to_drop
    docs = make_table(
        spark,
        DOCUMENTS_SCHEMA,
        ((i, text, "en", "web", len(text)) for i, text in enumerate(texts)),
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    expected = [
        (i, hashlib.sha256(text.encode()).hexdigest())
        for i, text in enumerate(clean_texts)
    ]
    assert (
        values(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [1, 1, 4, None, None]),
        ("line_dedup", [1, 1, 2, 3, 4, None, None]),
        ("near_duplicates", [1, 2, 3, 4, None, None]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, None, None]),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name, kept):
    rows = [(1, generate_text(60, 1))] * 2 + [
        (2, None),
        (3, ""),
        (4, generate_text(80_000, 4)),
    ]
    rows += [(None, generate_text(60, 5)), (None, f"{generate_text(60, 6)} {QUESTION}")]
    docs = make_table(
        spark, f"{DOCUMENTS_SCHEMA}, row_key int, row int, kept int", rows
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, folder)
    assert [doc_id for (doc_id,) in values(result, "doc_id")] == kept
    assert name == "byte_bpe" or result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    assert stage(spark, docs.limit(0), folder).isEmpty()
