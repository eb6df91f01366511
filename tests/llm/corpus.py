"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "node",
        "root",
        "words",
        "lines",
        "tokens",
        "size",
        "score",
        "kept",
        "count",
        "rank",
    ),
    *(
        "position",
        "place",
        "point",
        "start",
        "end",
        "toxic",
        "epoch",
        "cell",
        "digest",
        "a.b",
        "c`d",
    ),
)


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic text from synthetic words, with eight words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 5678 !!",
    "one",
    "Two Words",
    "  Ünï ÇÖDÉ İstanbul ΟΔΟΣ µ ß 漢字 🛒 é ́x no break\x1cfs\x85nel em\x00nul ",
    "It's <|endoftext|> DON'T, stop... 3.14, (a) b?! c.d \"e\". ,",
    "x" * 3000,
    "la " * 4000,
    generate_text(0, 20_000),
]


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, languages and sources, a duplicate row, and duplicate, null and extreme IDs."""
    rows = [
        (n, text, [None, "xx"][n % 2], [None, "", "é"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    id_cases = [
        (50, generate_text(1, 30)),
        (50, generate_text(1, 30)),
        (50, generate_text(2, 40)),
        (None, generate_text(3, 30)),
    ]
    id_cases += [(-(2**63), generate_text(4, 12)), (2**63 - 1, generate_text(3, 30))]
    return rows + [(doc_id, text, "xx", "web") for doc_id, text in id_cases]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' own columns."""
    return with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows).coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
