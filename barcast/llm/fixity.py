"""Audit replicas of WARC archives with Merkle trees.

Each replica of an archive is hashed into a tree: records are the leaves, and every internal node
covers a fixed range of byte offsets. Replicas with equal root digests are identical. Where roots
differ, the audit traverses only the mismatched branches to locate the divergent records.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.warc import extract_hashed_records
from barcast.workspace import materialize

# Bytes covered by a node at each level above the leaves. The top level spans an entire archive.
RANGE_BYTES = (2**16, 2**21, 2**26, 2**31)


@dataclass(frozen=True)
class MerkleTrees:
    """One ``(replica, archive, offset, length, digest)`` DataFrame per level, leaves to roots."""

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, archives_df: DataFrame) -> Self:
        """Build the trees from ``(replica, archive, content)`` rows, reading and hashing each once.

        Rows are deduplicated, and a null archive name is treated as an empty string.
        """
        records_df = extract_hashed_records(archives_df).fillna({"archive": ""})
        leaves_df = records_df.repartition("replica", "archive").distinct()
        levels = [materialize(leaves_df, "merkle-leaves")]
        for range_size in RANGE_BYTES:
            children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
            by_parent = levels[-1].groupBy(
                "replica", "archive", _range_start(range_size).alias("start")
            )
            nodes_df = by_parent.agg(
                F.sum("length").alias("length"),
                F.unhex(F.sha2(F.to_json(children), 256)).alias("digest"),
            )
            levels.append(
                materialize(
                    nodes_df.withColumnRenamed("start", "offset"), "merkle-nodes"
                )
            )
        return cls(tuple(levels))

    def audit(self, replicas: Sequence[str]) -> DataFrame:
        """Return one row per intact archive replica and one per divergent record in the others.

        An intact replica has ``status`` intact and its root digest in both digest columns. A record
        is altered, missing or unexpected based on a majority vote of ``replicas`` at its offset.
        Ties go to the replica listed first, and unlisted replicas are ignored. Inserting or
        deleting bytes shifts all subsequent records, so those are reported as divergent too.
        """
        replicas = list(dict.fromkeys(replicas))
        divergent_df = materialize(
            _find_divergent_replicas(self.suspect_records(replicas), replicas),
            "fixity-faults",
        )
        roots_df = self.levels[-1].filter(F.col("replica").isin(replicas))
        intact_df = roots_df.join(
            divergent_df, ["replica", "archive"], "left_anti"
        ).withColumns({"status": F.lit("intact"), "expected": F.col("digest")})
        return divergent_df.unionByName(intact_df, allowMissingColumns=True).select(
            "replica",
            "archive",
            "status",
            "offset",
            "length",
            "record_id",
            "target_uri",
            F.lower(F.hex("expected")).alias("expected_sha256"),
            F.lower(F.hex("digest")).alias("found_sha256"),
        )

    def suspect_records(self, replicas: Sequence[str]) -> DataFrame:
        """Return the records whose ancestors, from the root down, all differ across replicas."""
        *lower_levels, nodes_df = (
            level.filter(F.col("replica").isin(*replicas)) for level in self.levels
        )
        has_mismatch = (F.min("digest") != F.max("digest")) | (
            F.count("*") != len(replicas)
        )
        for range_size, children_df in zip(
            reversed(RANGE_BYTES), reversed(lower_levels)
        ):
            by_range = nodes_df.groupBy("archive", F.col("offset").alias("start"))
            mismatched_df = by_range.agg(has_mismatch.alias("differ")).filter("differ")
            nodes_df = children_df.withColumn("start", _range_start(range_size)).join(
                materialize(mismatched_df, "merkle-disputes"),
                ["archive", "start"],
                "left_semi",
            )
        return nodes_df.drop("start")


def _range_start(range_size: int) -> Column:
    return F.col("offset") - F.col("offset") % range_size


def _find_divergent_replicas(records_df: DataFrame, replicas: list[str]) -> DataFrame:
    """Find the replicas that differ from the majority at each offset.

    A missing record counts as a vote for having no record at that offset.
    """
    key_cols = ["archive", "offset"]
    ranked_replicas = F.posexplode(F.lit(replicas)).alias("seniority", "replica")
    replica_keys_df = (
        records_df.select(key_cols).distinct().select(*key_cols, ranked_replicas)
    )
    votes_df = replica_keys_df.join(
        records_df, [*key_cols, "replica"], "left"
    ).withColumn("support", F.count("*").over(Window.partitionBy(*key_cols, "digest")))
    metadata_cols = ("length", "record_id", "target_uri")
    vote_window = Window.partitionBy(key_cols).orderBy(
        F.desc("support"), "seniority", "digest"
    )
    consensus_df = votes_df.withColumn(
        "winner", F.first(F.struct("digest", *metadata_cols)).over(vote_window)
    )
    actual = F.col("digest")
    expected = F.col("winner.digest")
    status = F.when(actual.isNull(), "missing").when(expected.isNull(), "unexpected")
    return consensus_df.filter(~actual.eqNullSafe(expected)).select(
        "replica",
        *key_cols,
        status.otherwise("altered").alias("status"),
        *(F.coalesce(f"winner.{name}", name).alias(name) for name in metadata_cols),
        expected.alias("expected"),
        actual,
    )
