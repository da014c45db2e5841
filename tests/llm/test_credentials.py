"""Tests for secret scanning against a regex reference implementation. All credentials here are fake."""

import hashlib
import random
import re

from billfold.llm.credentials import STRONG_PATTERNS, WEAK_PATTERNS, find_secrets
from billfold.llm.queries import read_table, secret_spans
from tests.building import values
from tests.llm.corpus import (
    get_column_ordered_by_id,
    make_document,
    create_documents_df,
    create_documents_from_texts,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0/" * 5
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def reference_high_confidence_spans(text):
    return [
        *(
            ("assign", *match.span())
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]


def reference_credential_spans(text, max_distance):
    is_secret = {
        rule.name: rule.role == "secret" for rule in (*STRONG_PATTERNS, *WEAK_PATTERNS)
    }
    weak_spans = [
        (rule.name, *match.span())
        for rule in WEAK_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.check, match[0])
    ]

    def is_credential_pair(span_a, span_b):
        first, second = sorted((span_a, span_b), key=lambda span: span[1])
        is_near = (
            0 <= second[1] - first[2] <= max_distance
            and "\n\n" not in text[first[2] : second[1]]
        )
        return is_near and is_secret[span_a[0]] != is_secret[span_b[0]]

    paired_spans = [
        span
        for span in weak_spans
        if any(
            is_credential_pair(span, other)
            for other in weak_spans + reference_high_confidence_spans(text)
        )
    ]
    return sorted(
        reference_high_confidence_spans(text) + paired_spans, key=lambda span: span[1]
    )


def collect_detected_spans(spark, texts, **options):
    spans_per_doc = get_column_ordered_by_id(
        find_secrets(create_documents_from_texts(spark, texts), **options), "secrets"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        None: [],
        FAKE_SECRET_KEY: [],
        "user=alice at https://db.example.com": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY_ID}\r\n \r\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID}\n[other profile]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_SECRET_KEY}{' ' * 256}{FAKE_ACCESS_KEY_ID}": ["opaque", "access"],
        f"{FAKE_SECRET_KEY}{' ' * 257}{FAKE_ACCESS_KEY_ID}": ["access"],
        f"https://example.com/?q={FAKE_SECRET_KEY}": [],
        "Server=db.example.com;User=alice;Pwd=hunter2": [
            "endpoint",
            "account",
            "passphrase",
        ],
        "login: alice\npassword: hunter22": ["account", "assign"],
    }
    assert [
        [kind for kind, *_ in spans] for spans in collect_detected_spans(spark, cases)
    ] == list(cases.values())


def test_spans_match_reference_on_random_texts(spark):
    fragments = (
        *(
            "token",
            "PassWord",
            "api_key",
            "paſſword",
            "=",
            " : ",
            '"',
            "abc",
            "0123456789ab",
            "F",
            " ",
            "\n",
            "\n\n",
        ),
        *(
            "😀",
            "é",
            "AKIA",
            FAKE_ACCESS_KEY_ID,
            f" {FAKE_SECRET_KEY} ",
            " user=bob ",
            " pin=1234 ",
            " redis://cache ",
            "." * 15,
        ),
    )
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    assert collect_detected_spans(spark, texts, reach=12) == [
        reference_credential_spans(text, 12) for text in texts
    ]


def test_finds_all_spans_in_large_credential_dump(spark):
    line = f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}\n"
    (spans,) = collect_detected_spans(spark, [line * 10_000])
    assert len(spans) == 20_000 and spans[-1] == (
        "opaque",
        10_000 * len(line) - 41,
        10_000 * len(line) - 1,
    )


def test_rows_with_duplicate_or_null_ids_keep_their_own_spans(spark):
    rows = [
        make_document(None, FAKE_ACCESS_KEY_ID),
        make_document(None, f" {FAKE_ACCESS_KEY_ID}"),
        *[make_document(1, f"  {FAKE_ACCESS_KEY_ID}")] * 2,
    ]
    result_df = find_secrets(create_documents_df(spark, rows))
    assert values(result_df, "doc_id", "secrets.start") == [
        (1, [2]),
        (1, [2]),
        (None, [0]),
        (None, [1]),
    ]


def test_secret_spans_match_reference_on_sample_data(spark, sample_dir):
    texts = get_column_ordered_by_id(read_table(spark, sample_dir, "documents"), "text")
    rows = secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sorted(
            reference_high_confidence_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            serialized_spans.count(rule.name) for rule in STRONG_PATTERNS
        ]
