from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from mastwatch.llm.components import connected_components
from mastwatch.llm.jaccard import JaccardJoin, JoinSettings
from mastwatch.llm.signature_tree import SignatureTree
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    reference_components,
    with_edge_case_rows,
    split_words,
)


def shingles(text: str | None) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, len(words[:1])))
    )


def brute_force_similar_pairs(sets: dict) -> dict[tuple[int, int], int]:
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap and 100 * overlap >= 75 * (len(sets[a]) + len(sets[b]) - overlap)
    }


def test_signature_tree_matches_brute_force():
    rng = random.Random(0)
    sets = {n: set(rng.sample(range(14), rng.randint(1, 13))) for n in range(150)}
    arrays = [np.array(sorted(elements)) for elements in sets.values()]
    edges = {(min(a, b), max(a, b)): n for a, b, n in SignatureTree(arrays, 75).links()}
    assert edges == brute_force_similar_pairs(sets)
    assert SignatureTree(arrays, 75).components() == list(
        reference_components(sets, edges).values()
    )


def test_signature_tree_prunes_dissimilar_and_already_connected_pairs():
    def count_visited_pairs(n_common: int) -> int:
        sets = [np.r_[:n_common, 100 * n : 100 * n + 5] for n in range(1, 501)]
        tree = SignatureTree(sets, 75)
        tree.components()
        return tree.pairs_visited

    assert count_visited_pairs(n_common=5) == 1
    assert count_visited_pairs(n_common=90) < 5 * 500


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((200, n) for n in range(100, 140)),
        (300, 300),
        (path[1], path[0]),
    ]
    expected = reference_components({n for edge in edges for n in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "x long, y long")
    ).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    words = prose(9, 400).split()
    passage = prose(8, 60)
    long_text = prose(7, 40_000)
    return {
        **{
            n: apply_random_edits(prose(n % 3, 70 + n % 17), n, n % 4)
            for n in range(90)
        },
        **{100 + n: " ".join(words[9 * n : 9 * n + 80]) for n in range(12)},
        **{200 + n: f"{passage} {prose(200 + n, n)}" for n in range(30)},
        **{
            300: None,
            301: "",
            302: " \n",
            303: "One two",
            304: "one\tTWO",
            305: "one two x",
        },
        **{
            310: "É a",
            311: "é a",
            320: long_text,
            321: apply_random_edits(long_text, 1, 300),
            -5: prose(1, 71),
        },
        **{
            330: "a b c d e f g",
            331: "a b c d e f g h",
            332: "k l m n o p",
            333: "k l m n o p q",
        },
    }


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(block_documents=3, max_frequent=20)]
)
def test_clusters_and_pairs_match_brute_force(spark, texts, settings):
    sets = {n: shingles(text) for n, text in texts.items()}
    edges = brute_force_similar_pairs(sets)
    assert (330, 331) in edges and (332, 333) not in edges
    roots = reference_components(sets, edges)
    join = JaccardJoin(documents(spark, with_edge_case_rows(texts)), settings)
    assert collect_by_id(join.classes()) == {
        n: (n, len(sets[n]), roots[n]) for n in sets
    }

    representatives = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    assert {
        n: row.representative for n, row in collect_by_id(join.members).items()
    } == representatives
    assert sorted(join.pairs().collect()) == [
        (a, b, overlap, len(sets[a] | sets[b]))
        for (a, b), overlap in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(documents(spark, [])).classes().count() == 0
