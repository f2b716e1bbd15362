"""Tests for benchmark decontamination. All questions are synthetic."""

import re
from itertools import product

import pytest

from larder.llm.decontamination import (
    NUMBER,
    ContaminationRules,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)

ITEMS_SCHEMA = "item_id long, text string"

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then buys {} ripe melons for {}. If {} carries them all the "
    "way home again, which is {} {} longer, how far has the basket travelled in the end?"
)
ITEM = QUESTION_TEMPLATE.format("Maria", 3, "miles", 12, "Tom", "Maria", 3, "miles")
NUMERIC_TEXT = "sum of 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23"
BOILERPLATE = "which of the following statements is most likely true about"
REWRITTEN = QUESTION_TEMPLATE.format(
    "Ann", "2.5", "hours", "seven", "Bo", "Ann", 1, "hour"
)


@pytest.fixture
def benchmark(frame):
    items = [(1, ITEM), (1, ITEM), (None, NUMERIC_TEXT), (3, None), (4, "too short")]
    return frame(ITEMS_SCHEMA, items)


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_detects_copies_and_consistent_rewrites(
    request, frame, benchmark, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("like_a_cluster")
    contaminated = {
        (1, 1, False): f"{generate_text(1, 5000)} {ITEM} {generate_text(2, 50)}",
        (2, 1, False): ITEM.upper(),
        (3, 1, False): re.sub(r"\W+", "\n", ITEM.lower()),
        (4, 1, False): ITEM.replace("If", "[advert] If"),
        (5, 1, False): " ".join(ITEM.split()[9:26]),
        (6, 1, True): f"{REWRITTEN} {ITEM}",
        (None, 1, True): REWRITTEN,
        (8, None, False): NUMERIC_TEXT,
        (9, 1, False): ITEM.title(),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Ann", 5, "km", 7, "Bo", "Eve", 5, "km"),
        QUESTION_TEMPLATE.format("Ann", 5, "km", 7, "Bo", "Ann", 5, "kg"),
        NUMERIC_TEXT.replace("1", "7").replace("2", "8"),
        " ".join(ITEM.split()[16:25]),
        "too short",
    ]
    rows = [
        *((key[0], text) for key, text in contaminated.items()),
        *enumerate(clean_texts, start=20),
    ]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, rows + rows[:2] + make_edge_case_rows(generate_text(3, 30))),
        benchmark,
    )
    assert_same_rows(matches_df.drop("coverage"), list(contaminated))


def test_items_shorter_than_window_require_full_match(frame):
    items = [
        (1, "Which river flows through Vienna today?"),
        (2, "name the 3 primary colours"),
    ]
    rows = [
        (1, f"{generate_text(1, 50)} {items[0][1]} {generate_text(2, 50)}"),
        (2, "Which river flows through Prague today"),
        (3, items[1][1].title()),
        (4, "please name the seven primary colours"),
        (5, "Which river flows through Vienna at night?"),
        (6, "the 3 primary colours"),
    ]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, [*items, (3, ITEM)])
    )
    assert_same_rows(
        matches_df,
        [(1, 1, 1.0, False), (2, 1, 1.0, True), (3, 2, 1.0, False), (4, 2, 1.0, True)],
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_detects_rewrites_of_placeholder_heavy_items(request, frame, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("like_a_cluster")
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
    )
    list_templates = [
        "find the median of {0}",
        "{0} are to be sorted",
        "add up {0} and halve",
    ]
    original_numbers, new_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (10, 50)
    )
    items = [
        race_template.format("Tom", 5, 20, "Ann", 8, "km", 30),
        *(text.format(original_numbers) for text in list_templates),
    ]
    rewrites = [
        race_template.format("Bo", 7, 25, "Eve", 9, "km", 41),
        *(text.format(new_numbers) for text in list_templates),
    ]
    rows = [
        *enumerate(rewrites),
        *enumerate(
            (
                f"{generate_text(1, 40)} 1 2 3 {text} 4 5 6 {generate_text(2, 40)}"
                for text in rewrites
            ),
            10,
        ),
        (20, race_template.format("Bo", 7, 25, "Eve", 9, "kg", 41)),
        (21, rewrites[0].replace("runs", "swims")),
    ]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, enumerate(items))
    )
    assert_same_rows(
        matches_df,
        [
            (offset + item_id, item_id, 1.0, True)
            for offset in (0, 10)
            for item_id in range(4)
        ],
    )


def test_detects_embedded_items_in_scripts_without_spaces(frame):
    items = [
        "小明有5个苹果，吃了2个，还剩几个？",
        "日本で一番高いタワーは何ですか",
        "แม่น้ำสายใดยาวที่สุดในโลก",
    ]
    rows = [
        (0, f"请看例题{items[0]}答案如下"),
        (1, f"quiz{items[1]}と聞かれた"),
        (2, f"คำถาม{items[2]}ครับ"),
        (3, items[0].replace("5", "12")),
        (4, "小明有很多朋友，他们都喜欢苹果。"),
    ]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, enumerate(items))
    )
    assert_same_rows(
        matches_df,
        [*((item_id, item_id, 1.0, False) for item_id in range(3)), (3, 0, 1.0, True)],
    )


def test_numeric_tables_do_not_cause_join_explosion(frame):
    """Joining these windows on their templates alone would produce about ten billion pairs."""
    tables = [
        (i, " ".join(map(str, range(500 * i, 500 * i + 500)))) for i in range(400)
    ]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, tables[:201]), frame(ITEMS_SCHEMA, tables[200:])
    )
    assert_same_rows(matches_df, [(200, 200, 1.0, False)])


def test_boilerplate_does_not_cause_join_explosion(frame):
    """Joining on the boilerplate like any other window would produce over a billion pairs."""
    names = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=3)]
    items = [
        (item_id, f"{BOILERPLATE} x{name} y{name} z{name} or none")
        for item_id, name in enumerate(names)
    ]
    rows = [(doc_id, f"{BOILERPLATE} it? " * 10) for doc_id in range(10_000)]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, [*rows, (-1, items[7][1])]), frame(ITEMS_SCHEMA, items)
    )
    assert_same_rows(matches_df, [(-1, 7, 1.0, False)])


@pytest.mark.parametrize("stock_items", [2, 100])
def test_boilerplate_counts_towards_coverage(frame, like_a_cluster, stock_items):
    suffixes = [generate_text(seed, 10, 5000) for seed in range(8)]
    preamble = generate_text(9, 15, 5000)
    items = [
        (item_id, f"{BOILERPLATE if item_id < 4 else preamble} {suffix}")
        for item_id, suffix in enumerate(suffixes)
    ]
    rows = [
        (1, BOILERPLATE),
        (2, " ".join(items[1][1].split()[:13])),
        (3, preamble),
        (None, items[2][1]),
    ]
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, rows),
        frame(ITEMS_SCHEMA, items),
        ContaminationRules(stock_items=stock_items),
    )
    expected = [
        (2, 1, 0.65),
        (None, 2, 1.0),
        *((3, item_id, 0.6) for item_id in range(4, 8)),
    ]
    assert_same_rows(matches_df.drop("is_rewritten"), expected)


def test_drop_contaminated_with_bound_numbers_preserves_clean_rows(frame, benchmark):
    clean_rows = [(1, REWRITTEN), *make_edge_case_rows(generate_text(3, 30))]
    docs = frame(DOCS_SCHEMA, [*clean_rows, (1, ITEM), (None, ITEM.replace("3", "4"))])
    assert_same_rows(
        drop_contaminated(docs, benchmark, ContaminationRules(bound=(NUMBER,))),
        clean_rows,
    )


def test_plan_tokenizes_documents_once_without_python_udfs(
    spark, text_dir, benchmark, capsys
):
    find_contamination(
        spark.read.parquet(f"{text_dir}/documents.parquet"), benchmark
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
