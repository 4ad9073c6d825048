"""Byte-pair encoding (BPE) by tree concatenation, and decoding.

A long text is halved repeatedly, ignoring word boundaries, until its chunks are short. These leaves
are encoded in parallel across tasks and concatenated pairwise up the tree. A split may fall inside
a word, so each boundary is repaired: a window around it is re-encoded, and doubled until its tokens
match those on both sides. BPE output is valid if and only if each pair of adjacent tokens is, so
splicing at matching tokens gives the same result as encoding the whole text at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mastwatch.llm.batches import (
    to_list_array,
    map_batches,
    prefix_sums,
    iter_slices,
    split_words,
)
from mastwatch.operators.frames import extend, aggregate_by

LEAF_CHARS = 32_768

_FIRST_WINDOW = 64
_MIN_MATCHING_TOKENS = 8
_FAN_OUT = 64
_WORD_TABLE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = "It's  a\tprobe,\n'll 12 3\r\n!? 's\x0bé ́x\x0c."


class Codec:
    """Encodes and decodes Arrow arrays with a tokenizer in the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.first_window = max(
            [_FIRST_WINDOW, *(2 * len(token) for token in added_tokens)]
        )
        per_word_ids = [
            token
            for word in _PROBE_TEXT.split()
            for token in self.encode_text(word).tolist()
        ]
        self.drops_space = per_word_ids == self.encode_text(
            _PROBE_TEXT
        ).tolist() and all(token.split() == [token] for token in added_tokens)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts. If the tokenizer drops whitespace, each distinct word is encoded only once."""
        if not self.drops_space:
            return pa.array(
                map(self.encode_text, texts.to_pylist()), pa.list_(pa.int32())
            )
        words = split_words(texts)
        tokens = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[words.offsets])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching the first words seen up to a size limit."""
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        if (
            ids.nbytes + self._known_words.nbytes + uncached_words.nbytes
            <= _WORD_TABLE_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
            )
        return to_list_array(np.concatenate(ids), prefix_sums(np.concatenate(counts)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Null lists count as empty; null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
        unknown_indices = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        flat_ids = np.delete(flat_ids, unknown_indices)
        offsets = offsets - unknown_indices.searchsorted(offsets)
        if self.tokenizer.decoder is None and not self._spellings.null_count:
            return pc.binary_join(
                to_list_array(self._spellings.take(flat_ids), offsets), " "
            )
        id_lists = to_list_array(flat_ids, offsets)
        texts = [
            self.tokenizer.decode(id_list.as_py(), skip_special_tokens=False)
            for id_list in id_lists
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _spellings(self) -> pa.Array:
        max_id = max(self.tokenizer.get_vocab().values())
        return pa.array(map(self.tokenizer.id_to_token, range(max_id + 1)), pa.string())


class Node(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def concatenate(codec: Codec, leaves: Sequence[Node]) -> Node:
    """Recursively merge consecutive leaves into one node, re-encoding around each boundary."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = concatenate(codec, leaves[:middle])
    right = concatenate(codec, leaves[middle:])
    context_chars = codec.first_window
    while (ids := _splice(codec, left, right, context_chars)) is None:
        context_chars *= 2
    return Node(left.text + right.text, ids)


def _splice(
    codec: Codec, left: Node, right: Node, context_chars: int
) -> np.ndarray | None:
    """Return the merged token ids, or None if ``context_chars`` per side is too little context."""
    tail = left.text[-context_chars:]
    head = right.text[:context_chars]
    tail_ids, head_ids, window_ids = map(codec.encode_text, (tail, head, tail + head))
    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    num_stale_left = len(tail_ids) - prefix_len
    num_stale_right = len(head_ids) - suffix_len
    sides = (
        (
            left,
            tail,
            _common_prefix_length(tail_ids[::-1], left.ids[::-1]) - num_stale_left,
        ),
        (right, head, _common_prefix_length(head_ids, right.ids) - num_stale_right),
    )
    for node, context, num_matching in sides:
        # Unicode normalisation can reorder a combining mark across any number of others.
        only_combining_marks = all(category(char).startswith("M") for char in context)
        if len(context) < len(node.text) and (
            num_matching < _MIN_MATCHING_TOKENS or only_combining_marks
        ):
            return None
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate(
        [
            left.ids[: len(left.ids) - num_stale_left],
            boundary_ids,
            right.ids[num_stale_right:],
        ]
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_len = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_len] != second[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, plus ``decoded`` text if ``round_trip``.

    No special tokens are added and nothing is truncated or padded. A null text counts as empty and
    has no tokens. Duplicate rows and rows with a null id are encoded like any other; other columns
    are ignored. A text of up to ``leaf_chars`` characters is a single leaf and is never shuffled.
    """
    map_with_codec = _make_codec_mapper(docs_df, tokenizer_file)
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")

    def build_output_batch(
        codec: Codec, doc_ids: pa.Array, ids: pa.ListArray
    ) -> pa.RecordBatch:
        decoded = {"decoded": codec.decode(ids)} if round_trip else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    def encode_short_texts(
        codec: Codec, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in _encode_leaves(codec, batch):
            yield build_output_batch(codec, batch_slice["doc_id"], batch_slice["ids"])

    def merge_leaves(codec: Codec, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for doc_id, num_copies, doc_leaves in zip(
            batch["doc_id"], batch["copies"], batch["leaves"]
        ):
            nodes = [
                Node(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                for leaf in doc_leaves
            ]
            ids = pa.array([concatenate(codec, nodes).ids], pa.list_(pa.int32()))
            yield from [
                build_output_batch(codec, pa.repeat(doc_id, 1), ids)
            ] * num_copies.as_py()

    is_long = f"octet_length(text) > {leaf_chars} AND length(text) > {leaf_chars}"
    leaves_df = _split_into_leaves(texts_df.filter(is_long), leaf_chars)
    encoded_leaves_df = map_with_codec(
        leaves_df, _encode_leaves, f"{leaves_df.schema.toDDL()}, ids array<int>"
    )
    # Duplicate rows share their leaves, so a group never holds more than one text.
    grouped_df = aggregate_by(
        encoded_leaves_df,
        ["doc_id", "digest", "copies"],
        leaves="collect_list(struct(leaf, text, ids))",
    )
    encoded_short_df = map_with_codec(
        texts_df.filter(f"NOT ({is_long})"), encode_short_texts, schema
    )
    return encoded_short_df.unionByName(
        map_with_codec(
            extend(grouped_df, leaves="sort_array(leaves)"), merge_leaves, schema
        )
    )


def decode(tokens_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``, keeping special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """

    def decode_batch(codec: Codec, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
        )

    ids_df = tokens_df.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return _make_codec_mapper(tokens_df, tokenizer_file)(
        ids_df, decode_batch, "doc_id long, text string"
    )


def _split_into_leaves(texts_df: DataFrame, leaf_chars: int) -> DataFrame:
    """Halve each text until its chunks fit ``leaf_chars``, and shuffle the chunks across tasks.

    Seeking to a character scans all the text before it, so a text is split into branches first.
    """
    depth_expr = f"ceil(log2(length(text) / {leaf_chars}))"
    sized_df = extend(
        texts_df,
        digest="xxhash64(text)",
        step=f"int(ceil(length(text) / pow(2, {depth_expr})))",
    )

    def build_split_expr(size_expr: str) -> str:
        starts_expr = f"sequence(1, length(text), {size_expr})"
        return f"posexplode(transform({starts_expr}, start -> substring(text, start, {size_expr})))"

    keys = ["doc_id", "digest"]
    branches_df = sized_df.selectExpr(
        *keys, "step", f"{build_split_expr(f'step * {_FAN_OUT}')} AS (branch, text)"
    )
    leaves_df = branches_df.selectExpr(
        *keys, "branch", f"{build_split_expr('step')} AS (twig, text)"
    )
    leaf_index_expr = f"branch * {_FAN_OUT} + twig AS leaf"
    return aggregate_by(leaves_df, [*keys, leaf_index_expr, "text"], copies="count(*)")


def _encode_leaves(codec: Codec, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for batch_slice in iter_slices(batch):
        yield batch_slice.append_column("ids", codec.encode(batch_slice["text"]))


def _make_codec_mapper(df: DataFrame, tokenizer_file: str) -> Callable[..., DataFrame]:
    """Return a ``mapInArrow`` wrapper that passes in the codec. Only the driver reads the file."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def map_with_codec(
        input_df: DataFrame, func: Callable[..., Iterator], schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = None
            for batch in batches:
                codec = codec or Codec(tokenizer_broadcast.value)
                yield from func(codec, batch)

        return map_batches(input_df, process_partition, schema)

    return map_with_codec
