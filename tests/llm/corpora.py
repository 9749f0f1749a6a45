"""Small synthetic corpora for tests."""

import random

from tests.rows import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key doc found whole shard block size draw rank spans secrets removed kept figures "
    "fingerprint group copies repeats tokens w i KEPT_words log_ratio start end parts content"
).split()

SYLLABLES = "ka lo mi ne su ra ti po vé zü".split()


def random_text(seed, num_words):
    """Generate ``num_words`` pseudo-random words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_docs():
    """Return docs with nulls, blanks, special characters, very long text and duplicate rows, IDs and passages."""
    passage = random_text("shared", 70)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r"),
        (3, "Ünï\u00a0code 😀 İK \x00\x1c <|endoftext|> it's  \n\n x"),
        (-4, f"{random_text(4, 30)} {passage}"),
        (5, f"{passage}\n{random_text(5, 30)}"),
        (5, f"{passage}\n{random_text(5, 30)}"),
        (5, random_text(5, 60)),
        (6, passage.replace(" ", " \t")),
        (None, passage),
        (None, None),
        (7, "ha " * 400),
        (8, "ha " * 300 + "x" * 5_000),
        (2**62, f"{random_text(9, 60_000)} {passage}"),
    ]


def with_conflicting_columns(df):
    """Add columns whose names need quoting or collide with the operators' internal columns."""
    extra_exprs = [
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b c"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_exprs)


def make_corpus(spark, docs, schema=DOCS_SCHEMA):
    return with_conflicting_columns(make_df(spark, schema, docs))
