"""Tests for secret detection and redaction. All credentials used here are fake."""

from slotsync.llm.secret_scan import (
    HIGH_CONFIDENCE_KINDS,
    find_secrets,
    redact,
    with_secrets,
)
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import DOCS_SCHEMA, make_corpus, make_edge_case_docs
from tests.rows import values

SCHEMA = f"{DOCS_SCHEMA}, source string"
HEX = "0123456789abcdef01234567"
TEXTS = [
    f'😀é token = "{HEX}" and {HEX[:-1]} and X{HEX}{HEX}',
    "PassWord':hunter22 API_KEY=short apikey: 'abc.def' secret\t= tabbed1",
    "token=token: swallowed ſecret=notascii to\u212aen=kelvin1",
    "AKIA" + "A" * 15 + " AKIAAKIA" + "1" * 24 + " passwd=AKIA" + "B" * 16,
    "token=a1b2c3d4 " * 3_000,
]


def test_spans_match_reference_including_edge_cases(spark, workspace):
    rows = [
        *make_edge_case_docs(),
        *enumerate(TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[0], "b"),
        (None, TEXTS[1]),
    ]
    docs = make_corpus(spark, rows, SCHEMA)
    actual = [
        (
            row.doc_id,
            [
                (s.kind, s.start, s.end)
                for s in row.secrets
                if s.kind in HIGH_CONFIDENCE_KINDS
            ],
        )
        for row in with_secrets(docs, find_secrets(docs, workspace)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, plain.find_secret_spans(text)) for doc_id, text, *_ in rows]
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, workspace):
    shared_secrets = "password=Tutorial123 https://demo:Handbook42@host"
    private_token = "ghp_" + "made0up1" * 4
    rows = [
        *(
            (doc_id, shared_secrets, owner)
            for doc_id, owner in enumerate(["ann", "bo", None])
        ),
        *((doc_id, private_token, "ann") for doc_id in range(10, 30)),
        *(
            (doc_id, "token=Forked999", "ann" if doc_id % 2 else "bo")
            for doc_id in range(30, 40)
        ),
        (50, "secret=your-secret-here Bearer " + "x" * 30, "cy"),
        (51, "db://cy:Zq81kkPw@host", "cy"),
    ]
    secrets_df = find_secrets(make_corpus(spark, rows, SCHEMA), workspace)
    assert values(
        secrets_df.groupBy("kind", "verdict", "owners", "repositories").count()
    ) == [
        ("assign", "example", 2, 10, 10),
        ("assign", "example", 3, 3, 3),
        ("assign", "placeholder", 1, 1, 1),
        ("url", "live", 1, 1, 1),
        ("vendor", "live", 1, 20, 20),
    ]


def test_redaction_replaces_nested_spans_once_and_preserves_other_data(
    spark, workspace
):
    nested = f"é😀 token=Z{HEX}Z{HEX}Z, {HEX}"
    rows = [(1, nested), (1, nested), (None, nested), (1, "fine"), (2, None)]
    docs = make_corpus(spark, rows, SCHEMA)
    redacted_df = redact(docs, find_secrets(docs, workspace))
    assert redacted_df.dtypes == docs.dtypes
    assert values(redacted_df, "text") == [
        None,
        "fine",
        *["é😀 token=[SECRET], [SECRET]"] * 3,
    ]


def test_empty_input_returns_no_secrets(spark, workspace):
    docs = make_corpus(spark, [], SCHEMA)
    assert with_secrets(docs, find_secrets(docs, workspace)).collect() == []
