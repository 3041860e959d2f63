"""Incrementally scan all file versions for secrets, once per distinct content and rule version.

Blobs are content-addressed by SHA-256. A ledger stores the result for each (blob, rule version)
pair, including those with no findings. Each run scans and upserts the missing pairs, then joins
all findings back to every path containing the blob. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frames import nest_columns, unnest_columns
from barcast.llm.secret_rules import RULES, SPANS_SCHEMA, Rule, redact
from barcast.llm.text import sanitize_text
from barcast.sinks.upserts import UpsertTable
from barcast.workspace import materialize


@dataclass(frozen=True)
class SecretLedger:
    """Ledger of scan results, stored in ``folder``, for rows with ``text`` and the ``path`` columns.

    Multiple rows may share a path (e.g. versions of a file), and duplicate rows are allowed. Null
    text is treated as the empty blob. An interrupted run commits nothing. Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = RULES
    path: Sequence[str] = ("doc_id",)

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Add each row's content hash (``blob``) and secret ``spans`` of ``(kind, start, end)``.

        Spans are sorted by start offset, then by rule order. Input columns are preserved unless
        an output column has the same name.
        """
        return unnest_columns(
            self._joined(versions_df), blob=F.lower(F.hex("blob")), spans=F.col("spans")
        )

    def redacted(self, versions_df: DataFrame) -> DataFrame:
        """Redact the secrets in each row's text. Texts without secrets are unchanged."""
        return unnest_columns(
            self._joined(versions_df), text=redact(F.col("row.text"), F.col("spans"))
        )

    def update(self, versions_df: DataFrame) -> int:
        """Scan and upsert new (blob, rule version) pairs, and return their count."""
        hashed_df = versions_df.select(
            _content_hash().alias("blob"),
            F.xxhash64(*self.path).alias("holder"),
            sanitize_text().alias("text"),
        )
        unscanned_df = materialize(self._unseen(hashed_df), "unseen-blobs")
        n_pairs = unscanned_df.agg(F.sum(F.size("rule_versions"))).first()[0] or 0
        if n_pairs:
            # Read each blob from a single path to avoid skew from heavily duplicated content.
            pending_df = hashed_df.join(
                unscanned_df, ["blob", "holder"]
            ).dropDuplicates(["blob", "holder"])
            results = F.array_compact(F.array(*map(_scan_if_pending, self.rules)))
            self._table.upsert(pending_df.select("blob", F.inline(results)))
        return n_pairs

    def findings(self) -> DataFrame:
        """Return ``(blob, spans)`` for each blob with findings under the current rules."""
        rule_idx = (
            F.array_position(self._rule_versions, F.col("rule_version")).cast("int") - 1
        )
        findings_df = (
            self._table.read()
            .select("blob", rule_idx.alias("rule"), F.inline("spans"))
            .filter(F.col("rule") >= 0)
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        spans = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
            lambda span: F.struct(kinds[span.rule], span.start, span.end),
        ).cast("array<struct<kind: string, start: int, end: int>>")
        return findings_df.groupBy("blob").agg(spans.alias("spans"))

    def _unseen(self, hashed_df: DataFrame) -> DataFrame:
        """Return each blob to scan, with one representative path hash and its pending rules."""
        blobs_df = hashed_df.groupBy("blob").agg(F.min("holder").alias("holder"))
        scanned_df = (
            self._table.read()
            .groupBy("blob")
            .agg(F.collect_list("rule_version").alias("done"))
        )
        pending_versions = F.array_except(
            self._rule_versions, F.coalesce("done", F.array())
        )
        return (
            blobs_df.join(scanned_df, "blob", "left")
            .select("blob", "holder", pending_versions.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )

    def _joined(self, versions_df: DataFrame) -> DataFrame:
        self.update(versions_df)
        findings_df = materialize(self.findings(), "secret-findings")
        joined_df = nest_columns(versions_df, blob=_content_hash()).join(
            findings_df, "blob", "left"
        )
        return joined_df.withColumn("spans", F.coalesce("spans", F.array()))

    @property
    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    @cached_property
    def _table(self) -> UpsertTable:
        schema = f"blob binary, rule_version string, spans {SPANS_SCHEMA}"
        return UpsertTable(self.spark, self.folder, schema, ["blob", "rule_version"])


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_if_pending(rule: Rule) -> Column:
    result = F.struct(
        F.lit(rule.version).alias("rule_version"),
        rule.spans(F.col("text")).alias("spans"),
    )
    return F.when(F.array_contains("rule_versions", rule.version), result)
