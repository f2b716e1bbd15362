import pytest
from pyspark.sql.functions import col, count_if, expr

from larder.llm.quality import count_ngrams, score_quality
from larder.llm.queries import read_table, read_trusted_ids
from tests.llm.corpus import DOCS_SCHEMA, generate_text, assert_same_rows
from tests.support import get_sample_data_dir


def test_quality_filter_agrees_with_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    counts = count_ngrams(
        docs, read_trusted_ids(spark, data_dir).filter("doc_id % 2 = 0")
    )
    scored_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), counts
    )
    pass_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05


def test_duplicates_do_not_change_classification(frame):
    def add_typo(text: str, position: int) -> str:
        words = text.split()
        words[position % len(words)] = f"typo{position}"
        return " ".join(words)

    clean = [generate_text(seed, 150) for seed in range(400)]
    # Synthetic low-quality text: its words appear in no trusted document.
    low_quality = [generate_text(seed, 150).upper() for seed in range(400, 460)]
    high_quality = [
        *clean,
        *[clean[-1]] * 60,
        *(add_typo(clean[-2], 7 * i) for i in range(60)),
    ]
    docs = frame(
        DOCS_SCHEMA, enumerate([*high_quality, *low_quality, *[low_quality[0]] * 20])
    )
    scored_df = score_quality(docs, count_ngrams(docs, docs.filter("doc_id < 200")))
    assert scored_df.filter("base_failed").isEmpty()
    assert_same_rows(
        scored_df.filter("kept").select("doc_id"), zip(range(len(high_quality)))
    )


@pytest.mark.parametrize("is_exact", [True, False])
def test_heavy_duplication_does_not_change_classification(frame, is_exact):
    def make_duplicate(text: str, index: int) -> str:
        words = text.split()
        words[index % len(words)] = f"typo{index}"
        return text if is_exact else " ".join(words)

    def fit(texts: list[str]):
        docs = frame(DOCS_SCHEMA, enumerate(texts))
        return docs, count_ngrams(docs, docs.filter("doc_id < 200"))

    clean = [generate_text(seed, 150) for seed in range(400)]
    # Synthetic low-quality text: its words appear in no trusted document.
    low_quality = [generate_text(seed, 150).upper() for seed in range(400, 460)]
    high_quality = [*clean, *(make_duplicate(clean[-1], i) for i in range(3000))]
    docs, counts = fit(
        [
            *high_quality,
            *low_quality,
            *(make_duplicate(low_quality[0], i) for i in range(3000)),
        ]
    )
    accepted_df = score_quality(docs, counts).filter("kept")
    is_high_quality = col("doc_id") < len(high_quality)
    assert tuple(
        accepted_df.agg(count_if(is_high_quality), count_if(~is_high_quality)).first()
    ) == (len(high_quality), 0)
    if is_exact:
        assert abs(counts.corpus - fit([*clean, *low_quality])[1].corpus).max() < 0.001


def test_falls_back_to_base_rules_without_trusted_documents(frame, like_a_cluster):
    docs = frame(
        DOCS_SCHEMA,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(2, 49)),
            (3, generate_text(3, 30) * 3),
        ],
    )
    trusted_ids = frame("doc_id long", zip([None, *range(100, 200)]))
    scored_df = score_quality(docs, count_ngrams(docs, trusted_ids)).orderBy("doc_id")
    assert scored_df.select("kept", "score").collect() == [
        (True, 0),
        (False, 0),
        (False, 0),
    ]
