"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus names that need quoting.
CLASHING_COLUMNS = (
    "row result key spans anchor start score rank group weight salt slice position part "
    "fingerprint place vector others a.b c`d"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return make_df(spark, rows_with_lengths, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def assert_clashing_columns_survive(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "cé",
        "do",
        "er",
        "fü",
        "gi",
        "ho",
        "ly",
        "mo",
        "na",
        "pe",
        "ri",
        "st",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column; empty, blank and very long texts; and duplicate ids, texts and
    rows.
    """
    shared_passage = random_text(1, 80)
    duplicate_text = random_text(2, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, random_text(3, 60), None, None),
        (None, None, None, None),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, random_text(4, 50)),
        (5, f"{random_text(5, 40)} {shared_passage} {random_text(6, 40)}", "de", None),
        (6, f"{shared_passage}\n{random_text(7, 10)}", None, "books"),
        (7, shared_passage.replace(" ", " \n"), "fr", "books"),
        (8, f"{random_text(8, 60_000)} {shared_passage} {random_text(9, 30)}"),
        (9, "to " * 3000),
        (10, "x" * 70_000),
        (11, "ÀB \U0001f4c1 \0 漢字 é"),
        (-(2**63), "short"),
        (2**63 - 1, "short"),
    ]
