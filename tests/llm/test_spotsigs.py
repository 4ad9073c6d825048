from __future__ import annotations

import re
from itertools import combinations

import pytest

from mastwatch.llm import spotsigs
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    uses_python_worker,
    reference_components,
    with_edge_case_rows,
)


def reference_spot_signatures(
    text: str | None, settings: spotsigs.SpotSigsSettings = spotsigs.SpotSigsSettings()
) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if not words:
        return {text} if text else set()
    anchor_positions = [
        n for n, word in enumerate(words) if word in settings.anchors
    ] or range(len(words))
    signatures = set()
    for pos in [-1, *anchor_positions]:
        content_words = [
            word for word in words[pos + 1 :] if word not in settings.anchors
        ]
        chain = content_words[settings.distance - 1 :: settings.distance][
            : settings.chain
        ]
        signatures.add((words[pos] if pos >= 0 else "", *chain))
    return signatures


@pytest.mark.parametrize(
    "spots",
    [spotsigs.SpotSigsSettings(), spotsigs.SpotSigsSettings(chain=3, distance=2)],
)
def test_signatures_match_reference_implementation(spark, spots):
    base = prose(1, 90)
    texts = [
        base,
        base.upper(),
        apply_random_edits(base, 2, 6),
        "of the",
        "ünï cödé w0rds",
        "?!",
        "",
        None,
    ]
    fingerprints_df = spotsigs.compute_fingerprints(
        documents(spark, enumerate(texts)), spots
    )
    actual = {
        n: set(row.signatures) for n, row in collect_by_id(fingerprints_df).items()
    }
    expected = [reference_spot_signatures(text, spots) for text in texts]
    assert [len(actual[n]) for n in range(len(texts))] == list(map(len, expected))
    for a, b in combinations(actual, 2):
        assert len(actual[a] & actual[b]) == len(expected[a] & expected[b])
    assert not uses_python_worker(fingerprints_df)


def test_fingerprints_cover_full_text_of_every_row(spark):
    long_text = prose(3, 100_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, f"{long_text} the very end"),
        (3, None),
    ]
    actual = [
        row.fingerprint
        for row in spotsigs.compute_fingerprints(documents(spark, rows)).collect()
    ]
    assert actual[0] == actual[1] == actual[2] != actual[3] and actual[4] == ""


def test_with_signatures_preserves_input_columns(spark):
    docs = documents(spark, [(1, "the red fox")])
    assert (
        spotsigs.with_signatures(docs, "text", "new").drop("new").collect()
        == docs.collect()
    )


def test_jaccard_similarity_and_threshold(spark):
    rows = [([1, 2, 3], [1, 2, 3, 4]), ([1, 2], [1, 2, 3]), ([1], []), ([], [])]
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>")
    actual = pairs.selectExpr(
        spotsigs.jaccard_similarity("a", "b"),
        spotsigs.meets_similarity_threshold("a", "b", 0.75),
    )
    assert actual.collect() == [(0.75, True), (2 / 3, False), (0, False), (1, True)]


def test_clusters_match_brute_force(spark):
    texts = {
        n: apply_random_edits(prose(n % 4, 50 + n % 23), n, n % 5) for n in range(120)
    }
    texts |= {200: None, 201: "", 202: "", 203: texts[7]}
    texts |= {300 + n: f"{prose(9, 120)} {prose(300 + n, 48 - n)}" for n in range(40)}
    sets = {n: reference_spot_signatures(text) for n, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    actual = spotsigs.find_near_duplicates(documents(spark, with_edge_case_rows(texts)))
    assert dict(actual.collect()) == reference_components(texts, edges)


def test_shared_boilerplate_alone_produces_no_candidate_pairs(spark):
    rows = [(n, [*range(-40, 0), *range(10 * n, 10 * n + 10)]) for n in range(500)]
    signatures_df = spark.createDataFrame(rows, "doc_id long, signatures array<long>")
    posting_lists = spotsigs._build_posting_lists(signatures_df, 0.75)
    assert (
        posting_lists.count() > 500
        and spotsigs._prune_posting_lists(posting_lists, 0.75).isEmpty()
    )


def test_empty_input_returns_no_clusters(spark):
    assert spotsigs.find_near_duplicates(documents(spark, [])).count() == 0
