"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily, left to right, into the longest phrases found in a language's training
text. Fewer phrases mean a closer match: the phrase count times the logarithm of the training text's
length estimates the cross entropy. A suffix automaton of the training text finds the longest
matches with one table lookup per byte.

Texts are compared as UTF-8 after lowercasing letters and marks and collapsing each run of other
characters to a single space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.batches import map_slices, prefix_sums
from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by

UNDETERMINED = "und"

# Parsing is vectorized over thousands of segments of this many bytes. Phrases never span segments.
SEGMENT_BYTES = 256

_OVERSAMPLING = 16
_SAMPLING_BUCKETS = 2**40


class Automaton(NamedTuple):
    """The transitions of a suffix automaton over ``n_bytes`` of text. The initial state is 0."""

    n_bytes: int
    states: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def train(
    docs: DataFrame,
    *,
    sample_docs: int = 256,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, Automaton]:
    """Train an automaton for each non-null ``lang`` that has a ``text`` containing a letter.

    Each language is trained on the middle ``excerpt_chars`` characters of at most ``sample_docs``
    distinct texts, sampled by hash. Training fails if there are more than ``max_languages``
    languages. These limits bound the model size, at about 2 MB per language by default.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if counts.num_rows > max_languages:
        raise ValueError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    df = labelled.join(F.broadcast(docs.sparkSession.createDataFrame(counts)), "lang")
    sample_filter = f"pmod(xxhash64(text), {_SAMPLING_BUCKETS}) / {_SAMPLING_BUCKETS} * count < {_OVERSAMPLING * sample_docs}"
    df = with_columns_no_pushdown(
        df.filter(sample_filter),
        letters=r"regexp_replace(text, r'[^\p{L}\p{M}]+', ' ')",
    )
    start = f"int(greatest(1, (length(letters) - {excerpt_chars}) DIV 2))"
    excerpts = df.selectExpr(
        "lang", f"substring(letters, {start}, {excerpt_chars}) AS text"
    )
    ranked = extend(
        excerpts.filter(r"text RLIKE r'\p{L}'").distinct(),
        place="row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text), text)",
    )
    samples = aggregate_by(
        ranked.filter(f"place <= {sample_docs}"),
        ["lang"],
        text="array_join(sort_array(collect_list(text)), ' ')",
    )
    schema = "lang string, n_bytes long, states array<int>, symbols array<int>, targets array<int>"
    automata = samples.mapInArrow(_build_automata, schema).toArrow().sort_by("lang")
    return {
        lang.as_py(): Automaton(
            n_bytes.as_py(), *(array.values.to_numpy() for array in arrays)
        )
        for lang, n_bytes, *arrays in zip(*automata.columns)
    }


def identify_languages(
    docs: DataFrame,
    model: dict[str, Automaton],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each row from its full text.

    Returns ``passthrough_cols``, ``lang_pred``, ``score`` and ``fit``.

    ``score``, from 0 to 1, is the relative reduction in normalized phrase count over the next best
    language, or over one phrase per byte if there is no other. ``fit`` is the fraction of bytes
    after the first that extend a phrase of the predicted language. A text mixing two known languages
    and a text in an unknown language both score low, but only the latter has a low fit.

    Ties resolve to the first language in code point order and score 0. A text that is null or has
    no letters is ``und`` with score and fit 0, as is every text if the model is empty. Duplicate
    rows and null ids are kept; other columns are ignored.
    """
    labels = np.array([*sorted(model), UNDETERMINED], dtype=object)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        [tuple(model[lang]) for lang in labels[:-1]]
    )

    def predict(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("").to_pylist()
        lang_idx, scores, fits = _classify_texts(
            texts, [Automaton(*fields) for fields in model_broadcast.value]
        )
        passthrough = {name: batch[name] for name in passthrough_cols}
        return {
            **passthrough,
            "lang_pred": labels[lang_idx],
            "score": scores,
            "fit": fits,
        }

    passthrough_ddl = docs.select(*passthrough_cols).schema.toNullable().toDDL()
    schema = f"{passthrough_ddl}, lang_pred string, score double, fit double"
    return map_slices(
        docs.select(*dict.fromkeys([*passthrough_cols, "text"])), predict, schema
    )


def _classify_texts(
    texts: list[str], automata: list[Automaton]
) -> tuple[np.ndarray, ...]:
    """Return each text's language index (-1 if undetermined), score and fit."""
    if not automata:
        return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
    normalized = normalize_texts(texts)
    bits = np.log2([automaton.n_bytes + 1 for automaton in automata])
    n_phrases = count_phrases(normalized, automata)
    costs = n_phrases * bits[:, None]
    lengths = np.array([max(len(text), 1) for text in normalized])
    best, second_best = np.sort(np.vstack([costs, lengths * bits.max()]), axis=0)[:2]
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    lang_idx = costs.argmin(axis=0)
    scores = 1 - best / np.maximum(second_best, 1)
    fits = 1 - (n_phrases[lang_idx, np.arange(len(texts))] - 1) / np.maximum(
        lengths - 1, 1
    )
    return np.where(has_letter, lang_idx, -1), *np.where(
        has_letter, [scores, fits], 0.0
    )


def normalize_texts(texts: Sequence[str]) -> list[bytes]:
    """Lowercase letters and marks, collapse other character runs to a space, and encode as UTF-8."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    table[code_points] = 1
    for code_point in np.flatnonzero(table):
        char = chr(code_point)
        table[code_point] = ord(char.lower()[0] if category(char)[0] in "LM" else " ")
    normalized = []
    for text in np.split(
        table[code_points], np.cumsum([len(text) for text in texts[:-1]], dtype=int)
    ):
        keep_mask = text != ord(" ")
        keep_mask[1:] |= keep_mask[:-1]
        normalized.append(text[keep_mask].tobytes().decode("utf-32-le").encode())
    return normalized


def build_suffix_automaton(text: bytes) -> Automaton:
    """Build the minimal automaton that accepts the suffixes of ``text`` (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return Automaton(len(text), *np.array(edges, np.int32).reshape(-1, 3).T.copy())


def count_phrases(texts: Sequence[bytes], automata: Sequence[Automaton]) -> np.ndarray:
    """Return phrase counts, with one row per automaton and one column per normalized text."""
    n_segments = np.array([len(text) // SEGMENT_BYTES + 1 for text in texts])
    padded = b"".join(
        text.ljust(n * SEGMENT_BYTES, b"\0") for text, n in zip(texts, n_segments)
    )
    symbols_by_step = (
        np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    )
    totals = []
    for automaton in automata:
        byte_to_column, table, initial_entry = _build_parsing_table(automaton)
        entries = np.full(symbols_by_step.shape[1], initial_entry, np.int32)
        n_phrases = np.zeros_like(entries)
        for symbols in symbols_by_step:
            entries = table.take((entries >> 1) + byte_to_column.take(symbols))
            n_phrases += entries & 1
        totals.append(np.add.reduceat(n_phrases, prefix_sums(n_segments)[:-1]))
    return np.array(totals)


def _build_parsing_table(automaton: Automaton) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the byte-to-column map, the flattened state-by-column table and the initial entry.

    Each entry is twice the offset of the next state's row, plus 1 if the byte starts a new phrase.
    Column 0 is for padding and column 1 for bytes outside the language's alphabet. The last row is
    a state that matches nothing.
    """
    alphabet = np.flatnonzero(np.bincount(automaton.symbols))
    width = len(alphabet) + 2
    height = automaton.targets.max(initial=0) + 2
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[0], byte_to_column[alphabet] = 0, np.arange(2, width)
    state_entries = np.arange(height, dtype=np.int32) * (2 * width)
    columns = byte_to_column[automaton.symbols]
    from_start = automaton.states == 0
    restart = np.full(width, state_entries[-1], np.int32)
    restart[columns[from_start]] = state_entries[automaton.targets[from_start]]
    table = np.tile(restart + 1, (height, 1))
    table[automaton.states, columns] = state_entries[automaton.targets]
    table[:, 0] = state_entries
    return byte_to_column, table.ravel(), state_entries[-1]


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            fields = {
                "lang": row["lang"],
                **build_suffix_automaton(*normalize_texts([row["text"]]))._asdict(),
            }
            yield pa.record_batch({name: [value] for name, value in fields.items()})
