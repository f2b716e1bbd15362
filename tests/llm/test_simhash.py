import random
from itertools import combinations, pairwise

import pytest

from larder.llm.components import connected_components
from larder.llm.simhash import find_near_duplicate_pairs, drop_near_duplicates
from larder.runtime import cut_lineage
from tests.llm.corpus import DOCS_SCHEMA, generate_text, assert_same_rows
from tests.support import shuffled_rows


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 4), (3, 1000)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    frame, max_distance, max_bucket
):
    rng = random.Random(0)
    masks = (
        sum(1 << n for n in rng.sample(range(63), rng.randint(0, 3)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {-0x123456789ABCDEF ^ mask for mask in masks} | {0, 1, -(2**63)}
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    df = frame("fingerprint long", zip(fingerprints))
    assert_same_rows(
        find_near_duplicate_pairs(df, max_distance, cut_lineage, max_bucket), expected
    )


def test_path_and_star_graphs_each_form_one_component(frame):
    edges = [
        *pairwise(range(60)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (7, 7),
    ]
    roots = dict(
        connected_components(frame("a long, b long", edges), cut_lineage).collect()
    )
    assert len(roots) == 260 and roots[0] != roots[1000]
    assert all(root == roots[node // 1000 * 1000] for node, root in roots.items())


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_keeps_one_row_per_duplicate_group(request, frame, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("like_a_cluster")
    text_a = generate_text(1, 4000)
    text_b = generate_text(2, 80)
    text_c = generate_text(3, 80)
    expected = [(3, f"{text_a} again"), (6, text_b), (None, text_c), (7, None)]
    duplicates = [(5, text_a), (None, text_a), (6, text_b), (None, text_c), (8, " ")]
    expected += [(doc_id, generate_text(doc_id, 80)) for doc_id in range(1000, 1400)]
    duplicates += [(doc_id, text_b) for doc_id in range(200, 215)]
    deduplicated = drop_near_duplicates(frame(DOCS_SCHEMA, duplicates + expected))
    assert_same_rows(deduplicated, expected)
    # Above the broadcast limit, each duplicate shuffles its row, its key and a Bloom filter word.
    assert shuffled_rows(deduplicated) < (5 if is_broadcast else 4 * len(duplicates))
