from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mastwatch.llm import bpe, queries
from tests.llm.support import collect_by_id, documents, prose

# Synthetic tokenizer edge cases: contractions, special tokens, combining marks, casing, long runs.
FRAGMENTS = [
    *"a b 's 'll ' ! é Σ İ 7 42 한 字 😀 <|endoftext|> <|startoftext|> <| |> the ing".split(),
    *(" ", "  ", "\n", " ", "́", "̖", "ᄀ", "ᅡ", "\x1c", "\x00"),
    *("a" * 150, " " * 150, "̖" * 150, "ab" * 90, "!" * 130),
]


def random_edge_case_text(seed: int, n_fragments: int = 120) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def codec(tokenizer_file) -> bpe.Codec:
    return bpe.Codec(Tokenizer.from_file(tokenizer_file).to_str())


def encode_by_tree(codec: bpe.Codec, text: str, chunk_size: int) -> list[int]:
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    return bpe.concatenate(
        codec, [bpe.Node(chunk, codec.encode_text(chunk)) for chunk in chunks]
    ).ids.tolist()


def test_chunked_encoding_matches_full_text_encoding(codec):
    texts = [random_edge_case_text(seed) for seed in range(40)]
    texts += ["a" * 3001, prose(1, 900).replace(" ", ""), "e" + "̖" * 700 + "́"]
    for seed, text in enumerate(texts):
        chunk_size = random.Random(seed).choice([37, 101, 333])
        assert (
            encode_by_tree(codec, text, chunk_size) == codec.encode_text(text).tolist()
        )


def test_concatenate_within_long_word_reencodes_only_short_window(codec, monkeypatch):
    word = prose(2, 4000).replace(" ", "")
    halves = [
        bpe.Node(part, codec.encode_text(part)) for part in (word[:9001], word[9001:])
    ]
    input_lengths, encode = [], codec.encode_text
    monkeypatch.setattr(
        codec,
        "encode_text",
        lambda text: input_lengths.append(len(text)) or encode(text),
    )
    assert bpe.concatenate(codec, halves).ids.tolist() == encode(word).tolist()
    assert max(input_lengths) <= 512


def test_word_deduplication_does_not_change_encoding(codec):
    texts = ["", " ", *(random_edge_case_text(seed, 30) for seed in range(300))]
    expected = [codec.encode_text(text).tolist() for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_and_decodes_null_empty_and_duplicate_rows(
    spark, tokenizer_file, codec
):
    long_text = random_edge_case_text(5, 4000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Hi <|endoftext|>"),
        (4, long_text),
        (4, long_text),
        (None, long_text[7:]),
    ]
    encoded = bpe.encode(
        documents(spark, rows), tokenizer_file, leaf_chars=500, round_trip=True
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = codec.encode_text(text or "").tolist()
        expected[
            doc_id, tuple(ids), codec.tokenizer.decode(ids, skip_special_tokens=False)
        ] += 1
    assert (
        Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encoded.collect())
        == expected
    )


def test_byte_level_vocabulary_round_trips_exactly(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {seed: random_edge_case_text(seed) for seed in range(5)}
    tokens = bpe.encode(documents(spark, texts.items()), tokenizer_path, leaf_chars=300)
    invalid_tokens = spark.createDataFrame(
        [(8, None), (9, [None, -4, 10**6])], tokens.schema
    )
    assert dict(bpe.decode(tokens.union(invalid_tokens), tokenizer_path).collect()) == {
        **texts,
        8: "",
        9: "",
    }


def test_empty_table_has_no_tokens(spark):
    assert bpe.encode(documents(spark, []), queries.default_tokenizer()).count() == 0


def test_query_matches_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    actual = collect_by_id(queries.bpe_round_trip(spark, tables))
    for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        assert tuple(actual.pop(doc["doc_id"]))[1:] == (len(ids), *digests)
    assert not actual


@pytest.mark.parametrize("table_bytes", [0, 4_000, 2**24])
def test_word_cache_does_not_change_encoding(monkeypatch, table_bytes):
    monkeypatch.setattr(bpe, "_WORD_TABLE_BYTES", table_bytes)
    with open(queries.default_tokenizer(), encoding="utf-8") as config_file:
        codec = bpe.Codec(config_file.read())
    for texts in (
        [prose(1, 60), ""],
        [" "],
        [prose(2, 300), prose(1, 90)],
        [prose(2, 300)],
    ):
        expected = [codec.encode_text(text).tolist() for text in texts]
        assert codec.encode(pa.array(texts)).to_pylist() == expected
