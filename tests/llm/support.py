"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """size score ids hash place digest home template words content signatures spans weight
    n_lines _dropped _words row root node count lang_pred block pool text_0 given_0""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, letters: str = "aeinorst") -> str:
    """Generate random text in which every third word is a stop word."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(letters, k=rng.randint(4, 8)))

    return " ".join(
        random_word() if i % 3 else rng.choice(["the", "of"]) for i in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices("xyzq", k=9))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = spark.createDataFrame(spark.sparkContext.parallelize(full_rows, 3), SCHEMA)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return the texts as rows, plus three copies of the first: exact, with null text and with a null ID."""
    first = next(iter(texts.items()))
    return [*texts.items(), first, (first[0], None), (None, first[1])]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
