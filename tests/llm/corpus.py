"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "vé", "zö"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two\twords \r\n",
    "a\x0bb\x0cc\xa0d e\x00f",
    "ÄÖÜ straße İstanbul ǅ",
    "日本語のテキスト 😀 \U0010ffff",
    "<s> </s> <unk> <0x0A> ▁marked▁ text",
    "x" * 3000,
    "-" * 70 + " " * 70 + "end",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, as a simple reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, max_syllables: int = 3) -> str:
    """Generate a line of random words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with two partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def add_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its column name as the value."""
    return df.withColumns({name: F.lit(name) for name in names})


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[name]
        for row in sorted(
            df.select("doc_id", name).collect(), key=lambda row: row.doc_id
        )
    ]
