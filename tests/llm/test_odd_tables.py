"""Tests for empty tables and input columns whose names collide with the operators' own columns."""

import pytest
from pyspark.sql.functions import lit

from larder.llm import bpe, quality, simhash
from larder.llm.decontamination import find_contamination
from larder.llm.language_model import TrainingSettings, fit_and_score
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.secret_scan import SecretFilter, scan_secrets
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns

OPERATORS = {
    "simhash": simhash.near_duplicate_groups,
    "bytes": remove_repeated_bytes,
    "passages": remove_repeated_passages,
    "lines": drop_repeated_lines,
    "leaks": lambda docs: find_contamination(docs, docs),
    "scores": lambda docs: fit_and_score(
        docs, lit(False), TrainingSettings(n_rounds=0)
    )[1],
    "secrets": lambda docs: scan_secrets(docs, SecretFilter(("1",))),
    "tokens": lambda docs: bpe.encode_texts(docs, bpe.load_vocabulary()),
    "quality": lambda docs: quality.score_quality(
        docs, quality.count_ngrams(docs, docs)
    ),
}


@pytest.mark.parametrize("n_rows", [0, 1])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_document(frame, name, n_rows):
    rows = [(1, f"{generate_text(1, 100)} password=made-up-for-this-test")][:n_rows]
    result = OPERATORS[name](with_conflicting_columns(frame(DOCS_SCHEMA, rows)))
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    actual = [(row.doc_id, row.asDict().get("a.b", "a.b")) for row in result.collect()]
    assert actual == [(1, "a.b")] * n_rows
