from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from mastwatch.llm import queries
from mastwatch.llm.line_templates import drop_template_lines
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    with_edge_case_rows,
    split_words,
)

# Fictional names for test data.
NAMES = "ada bo cy di ed flo".split()


def templates_of(line: str) -> set[tuple]:
    tokens = split_words(line)
    masked = [None if re.search("[0-9@]|://", token) else token for token in tokens]
    tail_length = max(len(tokens) - 2, 0)
    fields = [
        range(2 + tail_length * n // 4, 2 + tail_length * (n + 1) // 4)
        for n in range(4)
    ]
    templates = set()
    for wildcard_positions in (
        {*fields[a], *fields[b]} for a in range(4) for b in range(a)
    ):
        template = tuple(
            None if n in wildcard_positions else token for n, token in enumerate(masked)
        )
        if sum(map(bool, template)) >= max(5, len(tokens) / 2):
            templates.add(template)
    fallback = masked if sum(map(bool, masked)) >= len(tokens) / 2 else tokens
    return templates or ({tuple(fallback)} if tokens else set())


@pytest.mark.usefixtures("either_join")
def test_drops_lines_that_differ_only_in_template_fields(spark):
    bodies = {
        n: f"{prose(n, 30)}\n\n{n} {n + 1}" + f"\nsame {NAMES[n]}" * 2 for n in range(6)
    }
    texts = {
        n: f"Page {n} of the archive\n{body}\nPosted by {NAMES[n]} in the main forum on {NAMES[-n]}"
        for n, body in bodies.items()
    }
    docs = documents(spark, texts.items())
    actual = collect_by_id(drop_template_lines(docs, "source", min_documents=6))
    assert {n: row.text for n, row in actual.items()} == {**bodies, 0: texts[0]}
    assert tuple(actual[3])[2:] == (7, 2, "web")


@pytest.mark.parametrize("keep_first", [True, False])
def test_template_removal_matches_brute_force(spark, keep_first):
    rng = random.Random(0)

    def make_random_line() -> str:
        return " ".join(rng.choices(["a", "b", "c", "7", "x@y"], k=rng.randrange(12)))

    texts = {n: "\n".join(make_random_line() for _ in range(30)) for n in range(60)}
    texts |= {
        60: None,
        61: "",
        62: "\n".join(make_random_line() for _ in range(20_000)),
    }
    doc_ids_by_template = defaultdict(set)
    for n, text in texts.items():
        for template in set().union(*map(templates_of, (text or "").split("\n"))):
            doc_ids_by_template[template].add(n)

    def should_keep_line(doc_id: int, line: str) -> bool:
        groups = (doc_ids_by_template[template] for template in templates_of(line))
        return all(
            len(ids) < 4 or (keep_first and doc_id == min(ids)) for ids in groups
        )

    docs = documents(spark, with_edge_case_rows(texts))
    actual = collect_by_id(
        drop_template_lines(docs, min_documents=4, keep_first=keep_first)
    )
    assert {n: row.text for n, row in actual.items()} == {
        n: text
        and "\n".join(line for line in text.split("\n") if should_keep_line(n, line))
        for n, text in texts.items()
    }
    assert (actual[60].n_lines, actual[60].n_dropped) == (0, 0)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).count() == 0


def test_query_drops_small_fraction_of_lines(spark, tables):
    drop_rate_df = queries.template_free_texts(spark, tables).selectExpr(
        "sum(n_dropped) / sum(n_lines)"
    )
    assert 0.01 < drop_rate_df.first()[0] < 0.2
