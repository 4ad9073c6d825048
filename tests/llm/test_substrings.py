from __future__ import annotations

import random

import pytest

from mastwatch.llm.substrings import (
    DifferenceCover,
    _extract_anchors,
    _expand_anchors_to_windows,
    remove_repeated_passages,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import setting


def reference_removed_positions(texts: dict, window: int) -> dict[int, set[int]]:
    seen, removed = set(), {n: set() for n in texts}
    for n in sorted(texts):
        words = split_words(texts[n])
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed[n].update(range(start, start + window))
            seen.add(passage)
    return removed


@pytest.mark.parametrize(
    "cover",
    [DifferenceCover(), DifferenceCover(window=9, period=7, residues=(1, 2, 4))],
)
def test_passage_deduplication_matches_brute_force(spark, cover):
    rng, texts = random.Random(0), {}
    # Test passages of window and window - 1 words at every pair of offsets in the period.
    for n in range(2 * 13 * 13):
        passage = prose(n, cover.window - n % 2)
        texts[n] = f"{'a ' * (n // 2 % 13)}{passage} x"
        texts[2000 - n] = f"{'b ' * (n // 26)}{passage}"
    texts |= {3000 + n: " ".join(rng.choices("pq", k=700)) for n in range(8)}
    texts |= {-1: None, -2: "", -3: "too short", -4: "too short", -5: "ha\n" * 100_000}
    texts |= {4000: texts[3000], 4001: texts[3000], 4002: None, 4003: texts[2000]}
    texts = dict(rng.sample(sorted(texts.items()), len(texts)))

    actual = collect_by_id(
        remove_repeated_passages(documents(spark, with_edge_case_rows(texts)), cover)
    )
    assert actual.keys() == texts.keys()
    for n, expected_removed in reference_removed_positions(texts, cover.window).items():
        words, row = split_words(texts[n]), actual[n]
        assert (row.n_words, row.n_removed) == (len(words), len(expected_removed))
        assert {
            pos for start, end in row.removed for pos in range(start, end)
        } == expected_removed
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in expected_removed
        ]
        assert expected_removed or row.text == texts[n]


@pytest.mark.parametrize("step", [_extract_anchors, _expand_anchors_to_windows])
def test_retried_task_emits_same_rows_regardless_of_input_order(spark, step):
    def run_step(ids: list[int]) -> list:
        rows = spark.sparkContext.parallelize(
            [(n, prose(1, 30), [0, 9]) for n in ids], 1
        )
        docs = spark.createDataFrame(
            rows, "doc_id long, text string, places array<int>"
        )
        return sorted(step(docs, DifferenceCover()).collect())

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        assert run_step([1, 2, 3, 4]) == run_step([4, 1, 3, 2])


def test_preserves_whitespace_in_remaining_text(spark):
    passage = prose(1, 25)
    docs = documents(spark, [(1, passage), (2, f" é\n\nb\t{passage} c  d\n")])
    assert collect_by_id(remove_repeated_passages(docs))[2].text == " é\n\nb\tc  d\n"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_residues_must_cover_every_difference():
    with pytest.raises(ValueError, match="difference cover"):
        DifferenceCover(residues=(0, 1, 2, 3))
