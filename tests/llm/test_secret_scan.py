"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from panelbook.llm.queries import secret_findings
from panelbook.llm.secret_scan import find_secrets, build_identifier_dictionary
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_extra_columns,
)

SAMPLE_CODE = """
def load_settings(environment, provider):
    manager = ConnectionManager(default_timeout, request_handler)
    return manager.resolve(environment.current_profile, provider.storage_backend)
"""
IDENTIFIER_NAMES = [
    "defaultConnectionProvider",
    "STORAGE_BACKEND_PROFILE",
    "resolve_current_environment",
    "RequestHandlerSettings2",
]
KEYWORD_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
REFERENCE_RULES = [
    ("assign", KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def random_key(seed: int, length: int = 28) -> str:
    alphabet = string.ascii_letters + string.digits
    return "7" + "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def identifiers(spark):
    leaks = [f"{SAMPLE_CODE}auth = '{random_key(0).lower()}'"] * 50
    return build_identifier_dictionary(
        with_extra_columns(
            documents(spark, [*leaks, *EDGE_CASE_TEXTS]), "part", "count"
        )
    )


def collect_findings(
    spark, identifiers, texts: list[str]
) -> list[list[tuple[str, str]]]:
    rows = find_secrets(documents(spark, texts), identifiers).collect()
    return [
        [
            (finding.kind, row.text[finding.start : finding.end])
            for finding in row.findings
        ]
        for row in rows
    ]


def test_base_findings_match_reference_regexes(spark, identifiers):
    rng = random.Random(1)
    fragments = [
        "toKen",
        "API_key",
        "apikey",
        "passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
    ]
    fragments += [
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d",
        "0a1b2c3d4e5f6789",
        "x.y",
        "\n",
        "é",
        "secret=",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=80)) for _ in range(300)],
    ]
    actual = collect_by_doc_id(find_secrets(documents(spark, texts), identifiers))
    seen_kinds = set()
    for doc_id, text in enumerate(texts):
        expected = [
            (kind, *match.span(1))
            for kind, pattern, min_length in REFERENCE_RULES
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        base_findings = [
            finding[:3]
            for finding in actual[doc_id].findings
            if finding.kind != "novel"
        ]
        assert base_findings == sorted(expected, key=lambda finding: finding[1])
        seen_kinds.update(kind for kind, *_ in base_findings)
    assert len(seen_kinds) == 3


def test_flags_random_strings_in_sensitive_contexts_as_novel(spark, identifiers):
    templates = [
        "Authorization: Bearer {}",
        "signing_key = '{}'",
        "db://admin:{}@host",
        "my key {}.",
    ]
    keys = [random_key(seed, 15 + seed) for seed in range(60)]
    texts = [
        f"😀{SAMPLE_CODE}{templates[i % 4].format(key)}{SAMPLE_CODE}"
        for i, key in enumerate(keys)
    ]
    assert collect_findings(spark, identifiers, texts) == [
        [("novel", key)] for key in keys
    ]


def test_ignores_identifiers_and_strings_outside_sensitive_contexts(spark, identifiers):
    texts = [f"session_key = {name}" for name in IDENTIFIER_NAMES]
    texts += [
        f"checksum {random_key(1)}",
        f"key\n{random_key(2)}",
        "the key misunderstandings",
    ]
    texts += [f"author: {random_key(5)}"]
    texts += [
        f"def qzx_vwk7_jjpyx(): pass\nauth = qzx_vwk7_jjpyx\n{generate_text(1, 200_000)}"
    ]
    assert collect_findings(spark, identifiers, texts) == [[]] * len(texts)
    assert collect_findings(spark, b"", texts[:4]) == [
        [("novel", name)] for name in IDENTIFIER_NAMES
    ]


def test_detects_keys_repeated_across_or_within_documents(spark, identifiers):
    leaked_key = random_key(0).lower()
    github_token = f"ghp_{random_key(3)}"
    texts = [
        f"auth = '{leaked_key}'\nold_auth = '{leaked_key}'",
        f"see {github_token}",
        f"token={random_key(4)}",
    ]
    expected = [
        [("novel", leaked_key)] * 2,
        [("novel", github_token)],
        [("assign", random_key(4))],
    ]
    assert collect_findings(spark, identifiers, texts) == expected


def test_redaction_handles_edge_case_rows_and_column_name_collisions(
    spark, identifiers
):
    texts = [f"é token={'0a1b2c3d' * 3}XY!"] * 2 + [None, "", "harmless"]
    docs = table(spark, [(None, text, None, None) for text in texts])
    redacted = collect_rows(
        find_secrets(with_extra_columns(docs, "findings"), identifiers), "redacted"
    )
    assert redacted == [(f"é token={'*' * 26}!",)] * 2 + [(None,), ("",), ("harmless",)]
    empty_df = documents(spark, [])
    assert find_secrets(empty_df, build_identifier_dictionary(empty_df)).collect() == []


def test_spans_and_digest_cover_full_matches(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "to\u212aen",
        "\u017fecret",
        "API_key",
        "secret=",
        *"=: '😀",
    ]
    fragments += [
        "AKIA",
        "Q7" * 8,
        "TOKEN",
        "0a1b2c3d" * 2,
        "x.y-",
        "\n",
        "\t",
        "\0",
        "\ufeff",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"AKIA{'Q7' * 8}TOKEN={'0a1b2c3d' * 3}",
        "é token = 'abcdef' token=abc",
    ]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(secret_findings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        row, spans = actual[doc_id], [span for *_, span in matches]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
