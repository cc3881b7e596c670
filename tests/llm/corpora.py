"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import SCHEMAS, WORD_PATTERN
from ledgerflow.sources.tables import create_small_dataframe

_SYLLABLES = "ka lo mi ne su tra vel on ir é ßa zu".split()
# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "document text_hash content spans start end group size target offset length position words "
    "fingerprint sketch range language kept score toxic host path rule verdict site payload row"
).split()


def words_in(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, length: int) -> str:
    """Generate `length` synthetic words, with a few high-frequency words and occasional periods."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(_SYLLABLES)
        suffix = "." if rng.random() < 0.15 else ""
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + suffix

    return " ".join(generate_word() for _ in range(length))


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows covering common edge cases.

    Includes nulls, duplicate texts, duplicate IDs, duplicate rows and a very long text.
    """
    shared_passage = generate_text(1, 120)
    original = generate_text(2, 400)
    edited_words = original.split()
    edited_words[200] = "changed"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "two\nwords",
        "no break   spaces\u0085 É é 😀 <|endoftext|> it's  \n\n 12 \x00 ",
        original,
        original,
        " ".join(edited_words),
        original.replace(" ", "\n"),
        f"{generate_text(3, 90)} {shared_passage} {generate_text(4, 70)}",
        f"{shared_passage} {generate_text(5, 100)}",
        f"{generate_text(6, 100)} {generate_text(7, 90)} {generate_text(6, 100)}",
        "a" * 3000,
        "b" * 400,
        "c" * 401,
        "tick tock " * 300,
        "line # one\nline # one\n \n \nline | two\r\nline | two\nline # one",
        f"é{generate_text(8, 90)}é",
        f"©{generate_text(8, 90)}è",
        f"{generate_text(9, 30_000)} {shared_passage}",
        *(generate_text(seed, 20 + 7 * seed) for seed in range(10, 30)),
    ]
    sources = ["web", "Books", None, "web", "é"]
    languages = ["en", "en", None]
    rows = [
        (3 * i - 6, text, languages[i % 3], sources[i % 5])
        for i, text in enumerate(texts)
    ]
    duplicate_row = (500, generate_text(40, 110), "en", "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (500, generate_text(41, 80), "en", "web"),
        (None, shared_passage, "de", None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a `documents` table from (doc_id, text[, lang, source]) rows, plus conflicting columns."""
    full_rows = [(*row, "en", "web")[:4] + (len(row[1] or ""),) for row in rows]
    return with_conflicting_columns(
        create_small_dataframe(spark, full_rows, SCHEMAS["documents"]).repartition(
            num_partitions
        )
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["pages"]).repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
