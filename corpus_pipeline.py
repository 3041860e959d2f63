"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last return the columns of ``docs_df``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frames import repartition_if_small
from barcast.llm.jaccard import JaccardJoin
from barcast.llm.packing import pack_documents, assemble_sequences
from barcast.llm.quality_classifier import fit_quality_classifier
from barcast.llm.queries import MIXTURE, QUALITY_THRESHOLD, read_training_labels
from barcast.llm.secret_ledger import SecretLedger
from barcast.llm.tokens import tokenizer_file
from barcast.session import get_session
from barcast.sinks.files import write_table
from barcast.sources.tables import read_table
from barcast.workspace import materialize, new_folder


def keep_good_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the quality labels and drop documents scoring below the threshold."""
    model = fit_quality_classifier(
        docs_df, read_training_labels(spark, sf_dir, "quality")
    )
    return repartition_if_small(docs_df).filter(model.score() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin().deduplicate(repartition_if_small(docs_df))


def redact_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document's text. No documents are dropped."""
    ledger = SecretLedger(spark, new_folder(spark, "secret-ledger"))
    return _update_char_counts(ledger.redacted(docs_df))


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row per document and epoch."""
    return _update_char_counts(MIXTURE.apply(docs_df))


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 2048-token sequence."""
    return pack_documents(docs_df, tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back."""
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir), name)
    return docs_df


def main() -> None:
    """Write the training sequences of a folder of tables, a row for each."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the sequences")
    args = parser.parse_args()
    write_table(assemble_sequences(run(get_session(), args.tables)), args.output)


def _update_char_counts(df: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, from the modified text."""
    if "n_chars" not in df.columns:
        return df
    return df.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
