import pytest

import corpus_pipeline
from larder.runtime import cut_lineage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

BANNER = "Subscribe to our newsletter today"
QUESTION = generate_text(99, 30, 5000)

CLEAN = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)}
WITH_BANNER = {
    doc_id: f"{BANNER}\n{generate_text(doc_id, 150)}" for doc_id in (20, 21, 22)
}
JUNK = {
    doc_id: generate_text(doc_id, 300).replace(" ", " | ") for doc_id in (30, 31, 32)
}
ROWS = [
    *(CLEAN | WITH_BANNER | JUNK).items(),
    (40, None),
    (None, ""),
    (41, "too short"),
    (50, CLEAN[3].replace(" ", "  ")),
    (None, CLEAN[4]),
    (5, CLEAN[5]),
    (60, f"{generate_text(60, 150)} {QUESTION}"),
]


@pytest.fixture
def folder(frame, tmp_path):
    labels = frame(
        "doc_id long, quality int, toxic int", [(doc_id, 1, 0) for doc_id in CLEAN]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = frame("item_id long, text string", [(1, QUESTION)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_produce_expected_rows_and_preserve_schema(
    spark, frame, folder, tokenizer
):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, ROWS).selectExpr("*", "length(text) AS n_chars")
    )
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in cleaning_stages:
        docs = cut_lineage(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert row_counts == [27, 27, 24, 23]

    expected = (
        CLEAN
        | WITH_BANNER
        | {doc_id: generate_text(doc_id, 150) for doc_id in (20, 21)}
    )
    assert_same_rows(
        docs,
        [
            (doc_id, text, len(text), *CONFLICTING_COLUMNS)
            for doc_id, text in expected.items()
        ],
    )
    tokens = {
        row.doc_id: row.token_ids for row in tokenize(spark, docs, folder).collect()
    }
    assert tokens == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_tokens(spark, frame, folder):
    frame(DOCS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
