"""Documents built for the tests, with odd rows, and a Spark session that counts on no other test."""

from __future__ import annotations

import pytest

LONG = "the quick brown fox jumps over the lazy dog near the river bank "
MENU = "  Home | About us | Contact | Imprint\t"
# Invented texts: nulls, blanks, repeats, a shared menu line, a very long text and one without white space.
ROWS = [
    (1, LONG * 3 + "\n" + MENU, "en", "web"),
    (2, LONG * 3 + "\n" + MENU, "en", "web"),
    (3, "der schnelle braune fuchs springt über den faulen hund\n" + MENU.upper(), "de", "web"),
    (4, None, "en", "web"),
    (5, "", None, None),
    (6, " \n\n \t", "de", "books"),
    (7, "12345 !!! ---", "en", "books"),
    (8, LONG * 400, "en", "books"),
    (9, "日本語のテキスト" * 200, None, "books"),
    (10, "x", "en", ""),
    (11, MENU + "\nleft alone", "de", "web"),
    (11, MENU + "\nleft alone", "de", "web"),
    (None, "no id but a text of its own with a few words in it", "en", "web"),
    (12, LONG * 3 + "again", "en", None),
]


@pytest.fixture(scope="session")
def docs(spark):
    # The extra columns carry names that operators use for results.
    rows = [(*r, len(r[1] or ""), -1, "mine") for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines int, score string").repartition(3)


@pytest.fixture(scope="session")
def folder(docs, scratch) -> str:
    """A data folder with these documents."""
    docs.write.parquet(f"{scratch}/corpus/documents.parquet")
    return f"{scratch}/corpus"


@pytest.fixture(scope="session")
def empty_folder(docs, scratch) -> str:
    docs.limit(0).write.parquet(f"{scratch}/corpus-without-rows/documents.parquet")
    return f"{scratch}/corpus-without-rows"
