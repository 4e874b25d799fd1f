"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter

from panelgrade.sources.inputs import create_small_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row_key row_no row rank node size copies digest count group draw hash spans place first "
    "shortened sketch target id label"
).split()

SYLLABLES = {
    "north": "ka ki ko ta ti to ra ri ssa nen lä vä hy".split(),
    "south": "ma mi mo lla ción do de ña que es os ar".split(),
    "east": "ши на ко ва ть про ст ен ый ра".split(),
}


def words(rng, n_words, lang="north"):
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(seed, n_words, lang="north"):
    return " ".join(words(random.Random(seed), n_words, lang))


def replace_random_words(rng, text, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = make_prose(1, 150_000)

# Covers nulls in every column; empty, blank and very long texts; duplicate rows; a duplicate ID.
EDGE_CASE_ROWS = [
    (1, make_prose(2, 40), "north", "a"),
    (1, make_prose(2, 40), "north", "a"),
    (2, make_prose(2, 40), None, "b"),
    (3, None, "north", "a"),
    (4, "", "south", None),
    (5, " \t\n", None, None),
    (None, make_prose(3, 30, "south"), "south", "b"),
    (None, None, None, None),
    (6, make_prose(4, 25), "north", None),
    (6, make_prose(5, 25), "north", "a"),
    (7, LONG_TEXT, "north", "c"),
    (8, LONG_TEXT + " more", "north", "c"),
    (9, "x" * 70_000, "south", "c"),
]


def make_docs_df(spark, rows):
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return create_small_df(
        spark, [(*row, *[None] * (4 - len(row))) for row in rows], DOCS_SCHEMA
    )


def make_docs_from_texts(spark, texts):
    return make_docs_df(spark, list(enumerate(texts)))


def with_clashing_columns(docs_df):
    extra_columns = [f"'own {name}' AS `{name}`" for name in [*CLASHING_NAMES, "a.b"]]
    return docs_df.selectExpr("*", *extra_columns, "map('k', 1) AS tags")


def assert_clashing_columns_preserved(rows):
    assert rows
    for row in rows:
        assert all(row[name] == f"own {name}" for name in [*CLASHING_NAMES, "a.b"])
        assert row.tags == {"k": 1}


def to_multiset(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)
