"""Predefined corpus jobs over a directory of tables. Each job takes ``(spark, tables)``.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)`` and ``embeddings (vec_id, embedding)``. The 20% held-out split is never used for training.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frames import repartition_if_small
from barcast.llm.jaccard import JaccardJoin
from barcast.llm.language import fit_languages
from barcast.llm.mixing import Mixture, cycled_weights
from barcast.llm.neighbours import GraphIndex
from barcast.llm.packing import SEQUENCE_LENGTH, pack_pieces, compute_shard_count
from barcast.llm.quality_classifier import fit_quality_classifier
from barcast.llm.quality_rules import fit_quality_rules
from barcast.llm.secret_ledger import SecretLedger
from barcast.llm.secret_rules import BASE_RULES
from barcast.llm.text import word_count
from barcast.llm.tokens import token_pieces, tokenizer_file
from barcast.llm.toxicity import fit_toxicity
from barcast.llm.training import held_out
from barcast.sources.tables import read_table
from barcast.workspace import materialize, new_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
MIXTURE = Mixture(cycled_weights([1, 2, 3]), budget_share=1.0, max_epochs=3)


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, tables, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def best_fit_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    docs = read_table(spark, tables, "documents")
    chunks_df = token_pieces(
        repartition_if_small(docs), tokenizer_file(), SEQUENCE_LENGTH
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        compute_shard_count(docs),
    )


def source_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """Compute how many words to sample per document, with source weights cycling 1, 2, 3."""
    sizes_df = _read_documents(spark, tables).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan_df = MIXTURE.plan(materialize(sizes_df, "document-sizes"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = _read_documents(spark, tables)
    assessed_df = fit_quality_rules(
        docs, read_training_labels(spark, tables, "quality")
    ).assess(docs)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def quality_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each document is high quality using attention over passages."""
    docs = _read_documents(spark, tables)
    model = fit_quality_classifier(docs, read_training_labels(spark, tables, "quality"))
    return _predict_labels(docs, model.score(), QUALITY_THRESHOLD)


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document the language whose reference sample encodes it at the lowest cost."""
    docs = _read_documents(spark, tables)
    predictions_df = fit_languages(docs.filter(~held_out())).identify(docs)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability as the maximum over its windows."""
    docs = _read_documents(spark, tables)
    model = fit_toxicity(docs, read_training_labels(spark, tables, "toxic"))
    return _predict_labels(docs, model.score(), TOXICITY_THRESHOLD)


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    ledger = SecretLedger(spark, new_folder(spark, "secret-ledger"))
    return ledger.scan(_read_documents(spark, tables)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(4, Fraction(85, 100)).groups(_read_documents(spark, tables))


def read_training_labels(spark: SparkSession, tables: str, label_col: str) -> DataFrame:
    """Read one column of ``labels`` as ``(doc_id, label)``, excluding held-out documents."""
    labels = read_table(spark, tables, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~held_out() & F.col("label").isin(0, 1))


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables, "documents"))


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
