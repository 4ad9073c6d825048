from __future__ import annotations

import corpus_pipeline
from mastwatch.llm.corpus import DOCUMENT_COLUMNS
from mastwatch.session import stage_to_parquet
from tests.llm.support import documents, apply_random_edits, prose

FOOTER = "the rest of our stories are in the store"


def test_each_stage_transforms_previous_stage_output(spark):
    bodies = {n: prose(n, 20_000 if n == 5 else 120) for n in range(12)}
    rows = [
        (n, f"{body}\n{FOOTER}", "en", ["a", None][n % 2]) for n, body in bodies.items()
    ]
    rows += [
        (20, None, None, None),
        (21, ""),
        (22, "12 34"),
        (23, FOOTER),
        (None, prose(30, 50)),
    ]
    rows += [(24, bodies[3], None), (25, apply_random_edits(bodies[4], 1, 1)), rows[1]]

    docs, results = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage_to_parquet(stage(spark, docs, ""))
        results.append(docs.collect())
    language_filtered, cleaned, deduplicated, mixed, tokenized = results

    assert all(tuple(result[0].asDict()) == DOCUMENT_COLUMNS for result in results[:-1])
    assert {row.doc_id for row in language_filtered} == {*bodies, 23, 24, 25, None}
    assert {row.lang for row in language_filtered} == {"en"}
    assert sorted(row.doc_id for row in cleaned) == [*bodies, 24, 25]
    assert {row.doc_id: row.text for row in deduplicated} == {**bodies, 0: rows[0][1]}
    assert all(row.n_chars == len(row.text) for row in [*cleaned, *mixed])
    word_counts = [
        sum(len(row.text.split()) for row in result) for result in (deduplicated, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 1
    assert sorted(row.doc_id for row in tokenized) == sorted(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized)


def test_language_filter_keeps_ambiguous_and_drops_unknown_languages(spark):
    rows = [(n, prose(n, 80), ["nb", "da"][n % 2]) for n in range(80)]
    rows += [(80, "The.", None), (81, prose(81, 200, "клмнопр"), None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, rows), ""
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(81))


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
