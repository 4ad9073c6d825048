from __future__ import annotations

import random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from mastwatch.llm import language, queries
from tests.llm.support import collect_by_id, documents, prose

GREEK, LATIN = "αβγδεζηθ", "aeinorst"


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    count = 0
    for start in range(0, len(text), language.SEGMENT_BYTES):
        remaining = text[start : start + language.SEGMENT_BYTES]
        while remaining:
            match_length = max(
                n for n in range(len(remaining) + 1) if remaining[:n] in reference
            )
            remaining, count = remaining[max(match_length, 1) :], count + 1
    return count


def test_suffix_automaton_finds_longest_matches():
    rng = random.Random(0)
    references = [bytes(rng.choices(b"abc ", k=size)) for size in (1, 5, 400)] + [
        b"a" * 300
    ]
    texts = [bytes(rng.choices(b"abcd ", k=size)) for size in (0, 1, 255, 256, 900)]
    texts += [b"a" * 700, references[2]]
    counts = language.count_phrases(
        texts, [language.build_suffix_automaton(ref) for ref in references]
    )
    assert counts.tolist() == [
        [brute_force_phrase_count(text, ref) for text in texts] for ref in references
    ]


def test_normalization_lowercases_and_removes_non_letters():
    assert language.normalize_texts(["  Éa, 12 B!\x00", "", "?"]) == [
        "éa b ".encode(),
        b"",
        b"",
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 80, GREEK), "el") for n in range(20)]
    rows += [(n, prose(n, 80, LATIN), "la") for n in range(20, 40)]
    rows += [
        (40, None, "none"),
        (41, "123", "digits"),
        (42, prose(0, 9, "xyz"), None),
        rows[0],
    ]
    return language.train(documents(spark, rows))


def test_training_uses_only_labelled_texts_with_letters(model):
    assert list(model) == ["el", "la"]


def test_predictions_for_edge_case_texts(spark, model):
    mostly_greek = f"{prose(1, 2_000, LATIN)} {prose(2, 300_000, GREEK)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (4, mostly_greek),
        (None, prose(77, 30).upper()),
    ]
    predictions = language.identify_languages(
        documents(spark, [*rows, rows[-1]]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "el",
        "la",
        "la",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert all(0.3 < row.score <= 1 for row in predictions[3:])


def test_fit_score_distinguishes_bilingual_text_from_unknown_language(spark, model):
    bilingual_text = f"{prose(50, 300, LATIN)} {prose(51, 200, GREEK)}"
    rows = [
        (1, bilingual_text),
        (2, prose(52, 300, "клмнопр")),
        (3, "The"),
        (4, None),
        (5, "12"),
    ]
    predictions = collect_by_id(
        language.identify_languages(documents(spark, rows), model)
    )
    assert predictions[1].fit > predictions[2].fit + 0.3
    assert [predictions[n].fit for n in (3, 4, 5)] == [1, 0, 0]


def test_ties_are_broken_alphabetically(spark, model):
    tied_model = {"b": model["la"], "a": model["la"]}
    (row,) = language.identify_languages(
        documents(spark, [(1, prose(5, 20))]), tied_model
    ).collect()
    assert (row.lang_pred, row.score) == ("a", 0)


def test_empty_tables(spark, model):
    empty_model = language.train(documents(spark, []))
    assert (
        language.identify_languages(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        language.train(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_held_out_accuracy(spark, tables):
    predictions = collect_by_id(queries.predicted_languages(spark, tables))
    docs = pq.read_table(f"{tables}/documents.parquet").to_pylist()
    held_out = [doc for doc in docs if crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs)
    assert {doc["doc_id"] for doc in held_out} == {
        n for n, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.97 * len(held_out)
