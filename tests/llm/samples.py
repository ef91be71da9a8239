"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc variant row start end score size weight rate copies target kept removed n_bytes n_tokens token_ids "
    "component_id node lowest list tile block query terms labels matches draw priority vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "It's 1234 ÉTÉ été e\u0301te\u0301, İstanbul ΟΔΟΣ ß ẞ ǅ",
    "no\u00a0break\u2003em \u3000 wide\u0085next\x1cfile\x00nul\u200bzero",
    "日本語の文章です。句点の後に空白はありません。",
    "👩\u200d👩\u200d👧 🇩🇪 \U0001fae8 ﬁn",
    "x<|endoftext|>y <|startoftext|>  <|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "aaaaaaa !!!!!!! ..... abababab",
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words mixed with a few common stop words."""
    rng = random.Random(seed)
    syllables = "an ed en er ha he in ing le ly nd on ou re sh st th ti é ü".split()

    def generate_word() -> str:
        word = (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        return word + rng.choices(["", ",", "."], [0.82, 0.08, 0.1])[0]

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return ``text`` with ``n_changes`` random words replaced by unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_changes):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    rows = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    return with_clashing_columns(spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def load_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
