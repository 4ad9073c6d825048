from __future__ import annotations

import numpy as np
import pytest

from mastwatch.llm import quality, queries
from mastwatch.llm.corpus import read_table
from mastwatch.llm.quality_views import build_document_views
from mastwatch.session import stage_to_parquet
from tests.llm.support import collect_by_id, documents, prose, with_edge_case_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    model = quality.fit_logistic(features, labels * 1.0, np.ones(20_000), penalty=0.1)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_co_training_propagates_metadata_pseudo_labels_to_content_view(spark):
    # Synthetic spam from one source: all-caps texts are labelled, digit-heavy texts are not.
    rows = [(n, prose(n, 60), "en", "library") for n in range(400)]
    rows += [(n, prose(n, 60).upper(), "en", "farm") for n in range(400, 500)]
    rows += [(n, prose(n, 60, "aeio0123"), "en", "farm") for n in range(500, 560)]
    labels = [(n, 1) for n in range(100)] + [(n, 0) for n in range(400, 500)]
    views = stage_to_parquet(build_document_views(documents(spark, rows)))

    def score_digit_texts(n_rounds: int) -> float:
        settings = quality.CoTrainingSettings(exchanges=n_rounds)
        model = quality.train(
            views, spark.createDataFrame(labels, LABEL_SCHEMA), settings
        )
        assert all(model.received.values()) == bool(n_rounds)
        scored = quality.score(views.filter("doc_id >= 500"), model)
        return scored.selectExpr("avg(content_score)").first()[0]

    assert score_digit_texts(n_rounds=2) < 0.2 < score_digit_texts(n_rounds=0)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 0), (2, None), (None, 1), (4, 7), (99, 1)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels):
    texts = {1: prose(1, 50), 2: None, 3: " ", 4: prose(4, 200_000)}
    docs = documents(spark, [*with_edge_case_rows(texts), (5, "x", None, None)])
    pages = [
        (1, None, None),
        (1, "http://a.example", "<title>A"),
        (None, "", ""),
        (4, "", ""),
    ]
    pages = spark.createDataFrame(pages, "doc_id long, url string, html string")
    views = stage_to_parquet(build_document_views(docs, pages))
    actual = collect_by_id(
        quality.score(
            views, quality.train(views, spark.createDataFrame(labels, LABEL_SCHEMA))
        )
    )
    assert [(actual[n].score, actual[n].keep) for n in (2, 3)] == [(0, False)] * 2
    assert all(
        actual[n].score < 0.5 if labels else actual[n].score == 0.5 for n in (1, 4, 5)
    )
    assert len(actual) == 5


def test_empty_input_returns_no_scores(spark):
    views = build_document_views(documents(spark, []))
    model = quality.train(views, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
    assert quality.score(views, model).count() == 0


def test_held_out_accuracy(spark, tables, tmp_path):
    labels = read_table(spark, tables, "labels")
    labels.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    for name in ("documents.parquet", "pages.parquet"):
        (tmp_path / name).symlink_to(f"{tables}/{name}")
    predictions = collect_by_id(queries.quality_scores(spark, str(tmp_path)))
    held_out = labels.filter("doc_id % 3 = 0").collect()
    assert sum(
        predictions[row.doc_id].keep == row.quality for row in held_out
    ) >= 0.93 * len(held_out)
