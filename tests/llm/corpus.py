"""Small test corpora. All texts, insults and credentials are synthetic."""

import random
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe, get_sample_tables_path

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "label",
        "weight",
        "found",
        "score",
        "blob",
        "holder",
        "spans",
        "range",
    ),
    *(
        "document",
        "digest",
        "first",
        "size",
        "taken",
        "epoch",
        "length",
        "offset",
        "with.point",
    ),
)


def generate_text(
    n_words: int, seed: int, syllables: str = "ka lo mi ren tus bea dor nif"
) -> str:
    """Generate ``n_words`` words of two to four random syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "  two\nwords ",
    "12 34 !!",
    "a a a a a a",
    "no break here\x1cnor\x85here",
    "É é ß İ ΟΔΟΣ é ́ 😀 漢字 \x00",
    "it's <|endoftext|> <b>#1</b> & 50% | $*",
    "line\nline\r\nline\n\n \n \nline",
    "x" * 30_000,
    generate_text(30_000, seed=0),
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return make_dataframe(spark, rows, DOCUMENTS_DDL)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def make_labels(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return make_dataframe(spark, enumerate(labels), "doc_id long, label int")


def read_sample_table(table: str, scale: str = "sf0.01") -> pd.DataFrame:
    return pd.read_parquet(f"{get_sample_tables_path(scale)}/{table}.parquet")
