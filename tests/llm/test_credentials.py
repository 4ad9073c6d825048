"""All credentials, usernames and hosts in these tests are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from mastwatch.llm import queries
from mastwatch.llm.credentials import find_secrets, redact
from tests.llm.support import collect_by_id, documents, with_edge_case_rows

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "madeUp0Secret/" * 3
HEX = "0123456789abcdef"

CASES = {
    f"😀 Token = '{HEX}'": [("assign", HEX), ("hex", HEX)],
    "API_KEY:abcdefghijkl": [("assign", "abcdefghijkl")],
    f"{FAKE_ACCESS_KEY[:17]} {HEX[:15]} secret=abcdefghijk": [],
    "token=secret: abcdefghijkl": [],
    "ſecret=abcdefghijkl": [],
    f"{FAKE_SECRET} alone": [],
    "user: ada at https://db.example": [],
    f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_SECRET}{' ' * 200}{FAKE_ACCESS_KEY}": [
        ("opaque", FAKE_SECRET),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": [("access", FAKE_ACCESS_KEY)],
    "user=ada password=${FROM_ENV}": [],
    "login: ada, pwd: h4x!": [("user", "ada"), ("password", "h4x!")],
    "pg://ada:h4x@db.example:54/x": [
        ("user", "ada"),
        ("password", "h4x"),
        ("endpoint", "db.example:54"),
    ],
    "": [],
    None: [],
}


def test_weak_matches_require_nearby_complementary_match(spark):
    texts = dict(enumerate(CASES))
    findings = collect_by_id(find_secrets(documents(spark, with_edge_case_rows(texts))))
    assert {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end]) for span in row.spans
        ]
        for doc_id, row in findings.items()
    } == CASES


def test_finds_all_credentials_in_long_document(spark):
    findings = find_secrets(documents(spark, [(1, "user=ada pwd=h4x!\n" * 10_000)]))
    assert findings.selectExpr("size(spans)").first()[0] == 20_000


def test_overlapping_findings_are_redacted_once(spark):
    docs = documents(
        spark, [(1, f"é token={HEX}x and {FAKE_ACCESS_KEY}."), (2, "clean"), (3, None)]
    )
    redacted = dict(redact(docs, find_secrets(docs), "#").collect())
    assert redacted == {1: "é token=# and #.", 2: "clean", 3: None}


def test_empty_table_has_no_findings(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_query_hashes_only_standalone_secrets(spark, tmp_path):
    docs = documents(spark, [(1, f"user=ada token={HEX}"), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:9:31,hex:15:31"
    assert collect_by_id(queries.secret_findings(spark, str(tmp_path))) == {
        1: (
            1,
            1,
            0,
            1,
            sha256(base_spans.encode()).hexdigest(),
            f"user:5:8,{base_spans}",
        ),
        2: (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    }


def test_query_full_match_spans_agree_with_reference_regex_scan(spark, tmp_path):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {"assign": (assign_pattern, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18)}
    rules["hex"] = ("[0-9a-f]+", 0, 16)
    keys = ["token=", "Secret' : '", "API_key:", "paſſwd=", "user=ada"]
    fragments = [
        *keys,
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:17],
        HEX,
        HEX[:11],
        *" \n\0😀é=aZ",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        ranks = [span[1] for span in spans]
        base_spans = [span[2] for span in spans]
        assert findings[doc_id][1:4] == tuple(map(ranks.count, range(3)))
        assert (
            findings[doc_id].base_sha256
            == sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(findings[doc_id].spans.split(","))
