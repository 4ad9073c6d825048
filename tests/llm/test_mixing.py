from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from mastwatch.llm import mixing, queries
from mastwatch.session import stage_to_parquet
from tests.llm.support import collect_by_id, documents, uses_python_worker

LAYOUT = mixing.MixLayout(block_words=16, shard_blocks=20)


def make_numbered_text(doc_id: int, n_words: int) -> str:
    return "\n".join(f"{doc_id}:{n}" for n in range(n_words))


# Word counts by source: B = 100, a = 2,000, b = 900, null = 1,000.
ROWS = [
    (1, make_numbered_text(1, 100), "en", "B"),
    (2, make_numbered_text(2, 2000), None, "a"),
    *((n, make_numbered_text(n, 30), "en", "b") for n in range(10, 40)),
    *((n, make_numbered_text(n, 250), "en", None) for n in range(40, 44)),
    (50, None, "en", "a"),
    (51, " \t", "en", "b"),
]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = documents(spark, [*ROWS, ROWS[0], (None, "no id")])
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    )
    return (
        docs,
        sizes,
        targets,
        stage_to_parquet(mixing.build_mix_plan(sizes, targets, LAYOUT)),
    )


def test_budget_above_source_cap_is_redistributed(mixed):
    # Of 6,000 words, B and null (weight 5) are capped at 200 and 2,000; a and b split 3,800 2:1.
    expected = {"B": 200, None: 2000, "a": 3800 * 2 / 3, "b": 3800 / 3}
    assert {row.source: row.target for row in mixed[2].collect()} == pytest.approx(
        expected
    )


def test_sampling_meets_source_targets_and_uses_documents_at_most_twice(mixed):
    actual = collect_by_id(mixing.count_sampled_words(*mixed[1:]))
    assert actual.keys() == {row[0] for row in ROWS}
    assert all(row.size <= row.taken <= 2 * row.size for row in actual.values())
    totals = Counter()
    for row in actual.values():
        totals[row.source] += row.taken
    assert totals == {"B": 200, None: 2000, "a": 2533, "b": 1267}


def test_blocks_fill_every_slot_and_contain_each_word_once_per_epoch(mixed):
    blocks = mixing.build_mixed_blocks(mixed[0], mixed[3]).collect()
    positions = sorted(
        block.shard * LAYOUT.shard_blocks + block.slot for block in blocks
    )
    assert positions == list(range(len(blocks)))
    assert sum(len(block.words) != LAYOUT.block_words for block in blocks) <= 8
    word_counts = Counter(word for block in blocks for word in block.words)
    assert (len(word_counts), word_counts.total(), max(word_counts.values())) == (
        4000,
        6000,
        2,
    )
    source_a_shard_counts = Counter(
        block.shard for block in blocks if block.source == "a"
    )
    assert (
        len(source_a_shard_counts) >= 18
        and len(set(source_a_shard_counts.values())) > 2
    )


def test_mixed_documents_preserve_text(mixed):
    texts_by_id = defaultdict(list)
    for row in mixing.build_mixed_documents(mixed[0], mixed[3], "source").collect():
        texts_by_id[row.doc_id].append(row.text)
    assert texts_by_id[1] == [make_numbered_text(1, 100)] * 2
    assert sorted(len(text.split()) for text in texts_by_id[2]) == [533, 2000]
    assert 50 not in texts_by_id and 51 not in texts_by_id


def test_mix_plan_is_independent_of_partitioning_and_uses_no_python_workers(mixed):
    _, sizes, targets, plan = mixed
    repartitioned_plan = mixing.build_mix_plan(sizes.repartition(5), targets, LAYOUT)
    assert set(repartitioned_plan.collect()) == set(plan.collect())
    assert not uses_python_worker(repartitioned_plan)


def test_permute_index_returns_a_permutation_for_any_size(spark):
    indices_df = spark.sql(
        "SELECT n, explode(sequence(0, n - 1)) i FROM VALUES 1, 2, 97, 500 AS t(n)"
    )
    actual = indices_df.selectExpr(
        "n", "i", f"{mixing.permute_index('i', 'n', '7')} AS moved"
    ).collect()
    assert sorted((n, permuted) for n, _, permuted in actual) == sorted(
        (n, i) for n, i, _ in actual
    )
    assert sum(i == permuted for _, i, permuted in actual) < 12


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_words_yields_no_samples(spark, rows, tmp_path):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in actual] == [(1, 0, 0, 0.0, 0, None)] * len(rows)
