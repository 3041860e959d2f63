"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with equal sets become one set.
2. Tokens that only one set holds come first in every prefix and match nothing. A set whose whole
   prefix consists of them is settled, which a fixed slice of the token space is enough to prove.
3. The other sets are indexed by single rare tokens and combinations of frequent ones.
4. Each set is verified against the hub of each of its signatures.
5. The strays of a signature are the sets outside its largest component. A few of them, the scouts,
   are verified against all its other components, then ever more, until no stray is left. So a
   large group of near copies costs its size and not its square, even where its hub is a stranger,
   and no link that could join two components is left out.

Every step is written to the shared folder, so the loss of an executor repeats one step at most.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import lengths_to_offsets, list_array, struct_array
from barcast.llm.components import connected_components
from barcast.llm.frames import (
    nest_columns,
    join_aggregates,
    explode_range,
    releasing_shuffles,
    unnest_columns,
)
from barcast.llm.shingles import CLASS_LIMITS, prefix_signatures, shingle_sets
from barcast.llm.text import map_texts, chunk_by_size
from barcast.workspace import materialize

# The slice of the token space that step 2 counts, as a multiple of the share a prefix takes.
_PROBE_FACTOR = Fraction(5, 3)
_FIRST_SCOUTS, _SCOUT_GROWTH = 8, 16
_BLOCK_SETS = 256
_CHUNK_TOKENS = 2**17


@dataclass(frozen=True)
class JaccardJoin:
    """Two documents link if their shingle sets overlap by ``threshold`` of their union or more.

    Shingles are compared by 64-bit hashes. A text with fewer than ``shingle_words`` words is one
    shingle. A null or wordless text has none and links with nothing. Rows need ``doc_id``, which
    may be null or repeated, and ``text``. ``class_limits`` change the cost and never the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    class_limits: tuple[int, ...] = CLASS_LIMITS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, n_shingles, component_id)`` per row: the least id that its links reach."""
        return self._grouped(docs).select(
            "document.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """The one row of each group that has its least id, with all its columns."""
        firsts = (
            self._grouped(docs)
            .filter(F.col("document") == F.col("first"))
            .select("document")
        )
        rows = nest_columns(docs, document=_document_key()).dropDuplicates(["document"])
        return unnest_columns(rows.join(firsts.distinct(), "document", "left_semi"))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All links ``(doc_a, doc_b, similarity)`` between different sets, and the sets' members.

        A set goes by its least id, and members are ``(doc_id, representative)``. Unlike ``groups``,
        this grows with the square of a group of near copies, as its result does.
        """
        with releasing_shuffles(docs.sparkSession):
            rows, sets, tokens, postings = self._index(docs)
            alone = postings.withColumns(
                {"component": F.col("set_id"), "scout": F.lit(True)}
            )
            links = self._verified(
                materialize(_cross_component_candidates(alone), "candidates"), tokens
            )
        for side in "ab":
            names = sets.select("set_id", "first.doc_id").toDF(side, f"id_{side}")
            links = links.join(names, side)
        ends = (
            F.least("id_a", "id_b").alias("doc_a"),
            F.greatest("id_a", "id_b").alias("doc_b"),
        )
        members = rows.join(sets, "digest").select("document.doc_id", "first.doc_id")
        return links.select(*ends, "similarity"), members.toDF(
            "doc_id", "representative"
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Each row's ``document``, its set's ``size`` and the ``first`` document of its group."""
        with releasing_shuffles(docs.sparkSession):
            rows, sets, tokens, postings = self._index(docs)
            roots = self._components(tokens, postings)
            placed = _with_component(sets, roots, "set_id", "component")
            firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
            groups = join_aggregates(
                placed.select("digest", "component"), firsts, "component"
            )
            groups = materialize(groups.select("digest", "first"), "near-copy-groups")
        first = F.coalesce("first", "document").alias("first")
        return rows.join(groups, "digest", "left").select("document", "size", first)

    def _index(
        self, docs: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """All rows, their distinct sets, and the unsettled sets' shared tokens and signatures."""
        rows = materialize(self._sketches(docs), "shingle-sketches")
        sets = materialize(self._distinct_sets(rows), "shingle-sets")
        tokens = materialize(
            self._shared_tokens(docs, sets.filter("open")), "shared-tokens"
        )
        sign = partial(_generate_signatures, self.threshold, self.class_limits)
        signatures = tokens.mapInArrow(
            sign, "set_id long, size long, signature long, reach long"
        )
        postings = materialize(
            _build_postings(materialize(signatures, "signatures")), "postings"
        )
        return rows, sets, tokens, postings

    def _sketches(self, docs: DataFrame) -> DataFrame:
        """Each row's set size, a 128-bit digest of the set, and its tokens in the counted slice."""
        limit = np.uint64(
            min(1, _PROBE_FACTOR * (1 - self.threshold)) * (2**64 - 1) // 1
        )
        sketch = partial(_sketch_texts, self.shingle_words, limit)
        found = map_texts(
            sketch, "size long, digest binary, probes array<long>", "text"
        )
        sketched = docs.select(_document_key().alias("document"), found.alias("found"))
        return sketched.select(
            "document", "found.*", F.monotonically_increasing_id().alias("row")
        )

    def _distinct_sets(self, rows: DataFrame) -> DataFrame:
        """One row per non-empty set, which is ``open`` unless too many tokens are its alone."""
        sets = rows.filter(F.col("size") > 0).groupBy("digest", "size")
        probes = sets.agg(
            F.min("row").alias("set_id"), F.first("probes").alias("probes")
        )
        private = (
            probes.select("set_id", F.explode("probes").alias("token"))
            .groupBy("token")
            .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
            .filter(F.col("holders") == 1)
            .groupBy("set_id")
            .agg(F.count("*").alias("private"))
        )
        shareable = F.col("size") - F.coalesce("private", F.lit(0))
        return (
            sets.agg(F.min("row").alias("set_id"), F.min("document").alias("first"))
            .join(private, "set_id", "left")
            .withColumn("open", self._reaches(shareable, F.col("size")))
            .drop("private")
        )

    def _shared_tokens(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """For each set, the tokens that it shares with another, and how many sets hold each."""
        shingle = partial(_shingle_texts, self.shingle_words)
        texts = docs.select(_document_key().alias("first"), "text").join(sets, "first")
        whole = texts.select("set_id", "size", "text").dropDuplicates(["set_id"])
        whole = whole.withColumn(
            "tokens", map_texts(shingle, "array<long>", "text")
        ).drop("text")
        stored = materialize(whole, "shingles")
        held = stored.select("set_id", "size", F.explode("tokens").alias("token"))
        counts = (
            held.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        return (
            join_aggregates(held, counts, "token")
            .groupBy("set_id", "size")
            .agg(F.collect_list(F.struct("token", "holders")).alias("shared"))
            .filter(self._reaches(F.size("shared").cast("long"), F.col("size")))
            .select(
                "set_id",
                "size",
                F.col("shared.token").alias("tokens"),
                "shared.holders",
            )
        )

    def _components(self, tokens: DataFrame, postings: DataFrame) -> DataFrame:
        spokes = postings.filter(F.col("set_id") != F.col("hub.set_id"))
        near_hub = spokes.filter(
            _passes_size_filter(F.struct("size", "reach"), F.col("hub"))
        )
        tried = materialize(
            _distinct_pairs(near_hub, "set_id", "hub.set_id"), "candidates"
        )
        roots = connected_components(self._verified(tried, tokens))

        waiting = spokes.filter(F.col("n_sets") > 2)
        quota = _FIRST_SCOUTS
        while not waiting.isEmpty():
            contested = materialize(_sample_postings(waiting, roots, quota), "postings")
            untried = _cross_component_candidates(contested).join(
                tried, ["a", "b"], "left_anti"
            )
            untried = materialize(untried, "candidates")
            links = self._verified(untried, tokens).select("a", "b")
            roots = connected_components(links.union(roots))
            tried = tried.union(untried)
            waiting = contested.filter(~F.col("scout") & (F.col("n_strays") > quota))
            quota *= _SCOUT_GROWTH
        return roots

    def _verified(self, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that link. A token of one set alone counts only in its size."""
        for side in "ab":
            named = (side, f"size_{side}", f"tokens_{side}")
            pairs = pairs.join(
                tokens.select("set_id", "size", "tokens").toDF(*named), side
            )
        common = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
        # As the output of a generator, the overlap is computed once and not again for the filter.
        counted = pairs.withColumn("both", F.explode(F.array(common)))
        both = F.col("both")
        either = F.col("size_a") + F.col("size_b") - F.col("both")
        linked = counted.filter(self._reaches(both, either))
        return linked.select("a", "b", (both / either).alias("similarity"))

    def _reaches(self, part: Column, whole: Column) -> Column:
        return part * self.threshold.denominator >= whole * self.threshold.numerator


def _document_key() -> Column:
    """What identifies a row even where ids repeat, ordered by id with nulls last."""
    missing = F.col("doc_id").isNull().alias("anonymous")
    return F.struct(missing, "doc_id", F.xxhash64("text").alias("text_hash"))


def _shingle_texts(width: int, texts: pa.Array) -> pa.Array:
    tokens, sizes = shingle_sets(texts, width)
    return list_array(tokens.view(np.int64), sizes)


def _sketch_texts(width: int, limit: np.uint64, texts: pa.Array) -> pa.Array:
    tokens, sizes = shingle_sets(texts, width)
    bounds = lengths_to_offsets(sizes)
    probed = tokens <= limit
    digests = [
        xxhash.xxh3_128_digest(tokens[a:b]) for a, b in pairwise(bounds.tolist())
    ]
    probes = list_array(
        tokens[probed].view(np.int64), np.diff(lengths_to_offsets(probed)[bounds])
    )
    return struct_array(
        size=sizes, digest=pa.array(digests, pa.binary()), probes=probes
    )


def _generate_signatures(
    threshold: Fraction,
    class_limits: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_shared = pc.list_value_length(batch["tokens"]).to_numpy()
        for part in chunk_by_size(n_shared, _CHUNK_TOKENS):
            sets = batch[part]
            owners, signatures, reach = prefix_signatures(
                sets["size"].to_numpy(),
                n_shared[part],
                sets["tokens"].flatten().to_numpy().view(np.uint64),
                sets["holders"].flatten().to_numpy(),
                threshold,
                class_limits,
            )
            signed = sets.select(["set_id", "size"]).take(owners)
            signed = signed.append_column(
                "signature", pa.array(signatures.view(np.int64))
            )
            yield signed.append_column("reach", pa.array(reach))


def _build_postings(signatures: DataFrame) -> DataFrame:
    """The signatures that can lead to a link, with their number of sets and their hub.

    The hub is the set with the most reach to spare, which makes it the likeliest to link.
    """
    spare = (F.col("reach") / F.col("size")).alias("spare")
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("n_sets"),
        F.max(F.struct(spare, "set_id", "size", "reach")).alias("hub"),
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "best_case"
        ),
    )
    joined = join_aggregates(
        signatures, buckets.filter(F.col("n_sets") > 1), "signature"
    )
    return joined.filter(
        _passes_size_filter(F.struct("size", "reach"), F.col("best_case"))
    ).drop("best_case")


def _sample_postings(postings: DataFrame, roots: DataFrame, quota: int) -> DataFrame:
    """The postings of signatures that span components, with about ``quota`` strays as scouts.

    A signature with no more strays than that sends them all. A set draws the same lot under all
    its signatures, so they tend to ask for the same pairs.
    """
    placed = postings.select("signature", "set_id", "size", "reach")
    placed = _with_component(placed, roots, "set_id", "component")
    parts = placed.groupBy("signature", "component").count()
    buckets = parts.groupBy("signature").agg(
        F.sum("count").alias("n_sets"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    lot = F.pmod(F.xxhash64(F.lit(quota), "set_id"), F.lit(2**52)) / 2**52
    scout = (F.col("component") != F.col("largest")) & (
        lot * F.col("n_strays") <= quota
    )
    contested = join_aggregates(
        placed, buckets.filter(F.col("n_strays") > 0), "signature"
    )
    return contested.withColumn("scout", scout).drop("largest")


def _cross_component_candidates(postings: DataFrame) -> DataFrame:
    """Pairs of a scout and a set of another component that share a signature and may link.

    Both sides of a signature are cut into blocks, and each pair of blocks is a key of its own.
    """

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / _BLOCK_SETS)

    def side(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        return rows.select(
            "signature",
            F.pmod(F.xxhash64("set_id"), blocks(own)).alias(f"block_{own}"),
            explode_range(blocks(other)).alias(f"block_{other}"),
            F.struct("set_id", "size", "reach", "component", "scout").alias(name),
        )

    scouts = (
        postings.filter("scout")
        .groupBy("signature")
        .agg(F.count("*").alias("n_scouts"))
    )
    scouted = join_aggregates(postings, scouts, "signature")
    joined = side(scouted.filter("scout"), "one", "n_scouts", "n_sets").join(
        side(scouted, "other", "n_sets", "n_scouts"),
        ["signature", "block_n_sets", "block_n_scouts"],
    )
    one, other = F.col("one"), F.col("other")
    once = (one.component < other.component) | (
        ~other.scout & (one.component > other.component)
    )
    return _distinct_pairs(
        joined.filter(once & _passes_size_filter(one, other)),
        "one.set_id",
        "other.set_id",
    )


def _passes_size_filter(one: Column, other: Column) -> Column:
    return (one["size"] <= other.reach) & (other["size"] <= one.reach)


def _distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    ).distinct()


def _with_component(
    rows: DataFrame, roots: DataFrame, key: str, name: str
) -> DataFrame:
    joined = rows.join(roots.toDF(key, name), key, "left")
    return joined.withColumn(name, F.coalesce(name, key))
