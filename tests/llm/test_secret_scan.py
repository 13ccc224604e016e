"""Tests for secret detection and redaction. All credentials here are fake."""

import random

from pyspark.sql import functions as F

from pricewright import workspace
from pricewright.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP" * 2 + "0000"
FAKE_SECRET_KEY = "Made/Up+" * 5
LINKED_CREDENTIAL_CASES = {
    "user=ada pwd: tulip": [("identifier", "ada"), ("secret", "tulip")],
    "pwd: tulip": [],
    "user=ada host=db.example.org pass the salt": [],
    "pwd=tulip pin=1234": [],
    "user=ada\n \npwd=tulip": [],
    "[one]\nuser=ada\n[two]\npwd=tulip\nhost=db:54": [
        ("secret", "tulip"),
        ("endpoint", "db:54"),
    ],
    "user=ada" + " " * 252 + "pwd=tulip": [("identifier", "ada"), ("secret", "tulip")],
    "user=ada" + " " * 253 + "pwd=tulip": [],
    "é login='ada', password='abc'": [("identifier", "ada"), ("secret", "abc")],
    "token=longenough at https://api.example.org/v1": [("endpoint", "api.example.org")],
    "sql://ada:t!p@db/x": [
        ("identifier", "ada"),
        ("secret", "t!p"),
        ("endpoint", "db"),
    ],
    f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}": [("secret", FAKE_SECRET_KEY)],
    FAKE_SECRET_KEY: [],
    "see https://example.org/wiki/Some/Very/Long/Path/With/Capitals/Inside": [],
}


def test_strong_matches_equal_brute_force_search(spark):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "api_key",
        "APIKEY",
        "to\N{KELVIN SIGN}en",
        "secret",
        "=",
        ":",
        " ",
        '"',
    ]
    fragments += [
        "'",
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
        "\N{GRINNING FACE}",
        "\n\n",
        "token=",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    texts += [
        "user=ab token=abcdef pwd=xyz\n" * 5000,
        "a" * 300_000,
        "G" * 300_000 + " pin=123",
    ]
    rows = find_secrets(
        documents(spark, [*texts, (9, texts[9]), (None, texts[10])])
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        strong_matches = [
            (span.kind, span.start, span.end) for span in row.secrets if not span.linked
        ]
        assert strong_matches == brute_force.secrets(row.text)
    assert {span.kind for row in rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_weak_matches_require_nearby_complementary_credential(spark):
    actual = {
        row.text: [
            (span.kind.removeprefix("linked_"), row.text[span.start : span.end])
            for span in row.secrets
            if span.linked
        ]
        for row in find_secrets(
            documents(spark, list(LINKED_CREDENTIAL_CASES))
        ).collect()
    }
    assert actual == LINKED_CREDENTIAL_CASES


def test_secrets_are_redacted_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write_table = workspace.write_table

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, path)

    monkeypatch.setattr(workspace, "write_table", record_plan_and_write)
    redaction_cases = {
        f'\N{GRINNING FACE} token = "{"ab" * 20}" é': '\N{GRINNING FACE} token = "#" é',
        FAKE_ACCESS_KEY_ID: "#",
        "user=ada pwd=tulip": "user=# pwd=#",
        "": "",
        None: None,
    }
    docs_df = documents(spark, list(redaction_cases)).withColumns(
        {"_secrets": F.lit(1), "key": F.lit(2)}
    )
    expected = [
        (doc_id, text, 1, 2) for doc_id, text in enumerate(redaction_cases.values())
    ]
    assert_same_rows(workspace.materialize(redact_secrets(docs_df, "#")), expected)
    assert len(plans) == 3
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Cartesian")
    )
