"""Synthetic test documents and pure Python reference implementations of tokenization and shingling."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from farehouse.operators.projection import create_local_df
from tests.test_retries import unreliable

_SYLLABLES = "ba ke li mo nu ra se ti vo wé zü the".split()

# Internal and output column names of the operators, which must handle inputs that already contain them.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "count",
    "score",
    "keep",
    "set",
    "node",
    "words",
    "start",
    "secrets",
    "license",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have almost no phrases in common."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Null, blank, very long and special-character texts, duplicate rows, duplicate IDs and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, random_text(9004, 60_000)),
    (9005, "x" * 100_000),
    (
        9006,
        "Ünïcode ÀÉ İß 日本語のテキスト 😀 a b   c\x00d  two  spaces\n\nIt's <|endoftext|> ▁mark ",
    ),
    (9007, "a repeated row"),
    (9007, "a repeated row"),
    (9008, "one id"),
    (9008, "with two texts"),
    (None, "a text without any id"),
    (None, None),
    (-5, "word"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding null metadata and columns with conflicting names."""
    df = create_local_df(spark, rows, StructType.fromDDL("doc_id bigint, text string"))
    null_string = lit(None).cast("string")
    metadata = (
        null_string.alias("lang"),
        null_string.alias("source"),
        length("text").cast("bigint").alias("n_chars"),
    )
    return df.select(
        "*", *metadata, *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def inject_task_failures(docs: DataFrame) -> DataFrame:
    """Simulate executor loss by failing first task attempts partway through reading the documents."""
    return unreliable(docs.drop("a.b"))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def shingle_set(text: str | None, n: int) -> set[tuple[str, ...]]:
    """Return the distinct ``n``-word shingles. A text with fewer words, but at least one, yields one shingle."""
    words = split_words(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan does not use Python workers."""
    assert not re.search(
        "Python|Pandas|Arrow|RDD", df._jdf.queryExecution().sparkPlan().toString()
    )
