"""All credentials in this module are synthetic test data from a seeded random generator."""

import random
import re
import string
from itertools import product

import pytest

from larder.llm.secret_scan import find_candidates, scan_secrets, train_secret_filter
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_labelled_texts(seed: int, n_texts: int) -> list[tuple[int, str, str]]:
    """Generate texts with one candidate each: a secret for even ids, a false positive for odd."""
    rng, texts = random.Random(seed), []
    for doc_id in range(n_texts):
        token = "7f" + "".join(rng.choices(string.hexdigits, k=rng.randint(20, 40)))
        secrets = [(f"token = '{token}'", "app.py"), (f"see {token}", "prod.env")]
        false_positives = [
            (f"commit {token}", "app.py"),
            (f"see {token}", "tests/data.txt"),
            (
                f"token = 'put_your_{rng.choice(['secret', 'access'])}_token_here'",
                "app.py",
            ),
        ]
        texts.append((doc_id, *rng.choice(false_positives if doc_id % 2 else secrets)))
    return texts


def test_finds_candidates_with_kind_and_offsets(frame):
    random_chars = "".join(
        random.Random(0).choices(string.ascii_uppercase + string.digits, k=36)
    )
    values = {
        "aws_access_key": f"AKIA{random_chars[:16]}",
        "github_token": f"ghp_{random_chars}",
        "assigned": f"p4ss!{random_chars[:5]}",
        "opaque": random_chars.lower(),
    }
    template = (
        "😀é {} and key={}\n"
        + generate_text(1, 9000)
        + ' DB_Password: "{}", or {}. key=short'
    )
    text = template.format(*values.values())
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, "a" * 50_000),
        *make_edge_case_rows(generate_text(2, 30)),
    ]
    candidates = find_candidates(frame(DOCS_SCHEMA, rows)).select(
        "doc_id", "kind", "start", "end", "value"
    )
    spans = [
        (kind, text.index(v), text.index(v) + len(v), v) for kind, v in values.items()
    ]
    assert_same_rows(
        candidates, [(doc_id, *span) for doc_id in (1, None) for span in spans]
    )


def test_matches_assignments_padded_with_spaces_and_tabs(frame):
    # Synthetic test credentials.
    values = {
        "assigned": "p4ss!made-up",
        "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZXVw",
    }
    paddings = [" ", "   ", "\t", " \t ", " " * 200]
    cases = [
        (
            f"password{padding}{operator}{padding}{value}",
            kind,
            value,
            f"password {operator} ",
        )
        for padding, operator, (kind, value) in product(paddings, "=:", values.items())
    ]
    candidates = find_candidates(
        frame(DOCS_SCHEMA, enumerate(text for text, *_ in cases))
    )
    expected = [
        (doc_id, kind, text.index(value), len(text), value, before)
        for doc_id, (text, kind, value, before) in enumerate(cases)
    ]
    assert_same_rows(
        candidates.select("doc_id", "kind", "start", "end", "value", "before"), expected
    )


def test_random_forest_filters_false_positives_in_held_out_texts(frame, capsys):
    train_df, test_df = (
        frame(f"{DOCS_SCHEMA}, source string", generate_labelled_texts(seed, 300))
        for seed in (1, 2)
    )
    findings = find_candidates(train_df, "source").selectExpr(
        "*", "doc_id % 2 = 0 AS is_secret"
    )
    secrets = scan_secrets(
        test_df, train_secret_filter(findings, max_rows=250), "source"
    )
    assert_same_rows(secrets.select("doc_id"), zip(range(0, 300, 2)))
    secrets.explain()
    assert not re.search("Python|Pandas|Arrow|UDF", capsys.readouterr().out)


@pytest.mark.parametrize(
    "labelled", [[], [("x", None, None, None, False), (None,) * 5]]
)
def test_filter_keeps_all_candidates_unless_trained_on_both_classes(frame, labelled):
    secret_filter = train_secret_filter(frame(FINDINGS_SCHEMA, labelled))
    assert (
        secret_filter.score(frame(FINDINGS_SCHEMA, [(None,) * 5])).first().confidence
        == 1
    )
