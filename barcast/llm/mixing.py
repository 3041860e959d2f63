"""Mix sources to target weights, truncating each at its exact token budget.

Documents are ordered pseudo-randomly within each source by a hash key. The key space is split into
equal ranges, so even a source that dominates the corpus is sorted and summed across many tasks. A
document's prefix sum is the total of the preceding ranges plus its offset within its own range.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.frames import nest_columns, explode_range, unnest_columns
from barcast.llm.text import WORD_PATTERN, word_count
from barcast.workspace import materialize

Weights = Callable[[Column], Column]

# Wrapping the source in a struct makes joins and grouping null-safe. The schema matches the stored
# type, including nullability, so that joining and sorting the documents share one shuffle.
_RANGE_SCHEMA = "struct<source: string, number: bigint>"


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def cycled_weights(weights: Sequence[float]) -> Weights:
    """Assign weights cyclically to sources in code point order, with the null source last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(value) for value in weights])[source_index % len(weights)]

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """Allocate ``budget_share`` of the corpus size to sources in proportion to their ``weights``.

    Each source is capped at ``max_epochs`` times its size. Excess budget is redistributed by weight
    until no source exceeds its cap or all have reached it. Each source is sorted in
    ``2 ** range_bits`` ranges; the range count does not affect results. Weights and targets are
    computed in a single task, on one row per source.
    """

    weights: Weights
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    range_bits: int = 12

    def plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``taken`` to rows ``(doc_id, source, size, ...)``.

        Per source, ``taken`` sums to the target rounded to a whole token. Each full epoch includes
        every document once; the last reads them in key order and may stop mid-document. Null is a
        valid source, a null size counts as 0, and a source without tokens contributes nothing.
        Duplicates count separately. Existing output columns are overwritten and others preserved.
        """
        result_cols = {
            name: F.col(name) for name in ("size", "source_size", "target", "taken")
        }
        return unnest_columns(
            self._cut(doc_sizes, F.col("size"), F.col("size")), **result_cols
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, sized in words, with each row repeated per epoch that uses it.

        The document that exhausts a source's budget is truncated after the last allocated word.
        Documents without words are always excluded. Other edge cases are handled as in ``plan``.
        """
        size, allocated = F.col("size"), F.col("taken")
        doc_epochs = (
            self._cut(docs, word_count(), F.xxhash64("text"))
            .filter(allocated > 0)
            .withColumn("epoch", explode_range(F.ceil(allocated / size)))
        )
        remaining = allocated - F.col("epoch") * size
        words = F.regexp_extract_all(
            "row.text", F.lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
        )
        truncated_text = F.when(
            remaining < size, F.array_join(F.slice(words, 1, remaining.cast("int")), "")
        )
        return unnest_columns(
            doc_epochs, text=truncated_text.otherwise(F.col("row.text"))
        )

    def _cut(self, docs: DataFrame, size: Column, tiebreaker: Column) -> DataFrame:
        key = F.xxhash64(F.lit(self.seed), "doc_id", tiebreaker)
        key_range = F.struct("source", F.shiftright(key, 64 - self.range_bits)).cast(
            _RANGE_SCHEMA
        )
        keyed_docs = nest_columns(
            docs, range=key_range, key=key, size=F.coalesce(size, F.lit(0)).cast("long")
        )
        range_sizes = keyed_docs.groupBy("range").agg(F.sum("size").alias("range_size"))
        budgets = materialize(
            self._budgets(materialize(range_sizes, "range-sizes")), "range-budgets"
        )
        range_window = Window.partitionBy("range").orderBy("key", "row.doc_id", "size")
        remaining = F.col("left_for_range") - _exclusive_prefix_sum(
            "size", range_window
        )
        last_epoch_size = F.greatest(F.lit(0), F.least(remaining, "size"))
        allocated = F.col("full_epochs") * F.col("size") + last_epoch_size
        return keyed_docs.join(budgets, "range").withColumn("taken", allocated)

    def _budgets(self, range_sizes: DataFrame) -> DataFrame:
        """Compute each range's source totals and the last epoch's remaining budget at its start."""
        range_sizes = range_sizes.withColumn("of", F.struct("range.source"))
        sources = range_sizes.groupBy("of").agg(
            F.sum("range_size").alias("source_size")
        )
        targets = self._targets(
            sources.withColumn("weight", self.weights(F.col("of.source")))
        )
        range_offset = _exclusive_prefix_sum(
            "range_size", Window.partitionBy("of").orderBy("range.number")
        )
        budget = F.round("target").cast("long")
        epoch_size = F.greatest("source_size", F.lit(1))
        return range_sizes.join(targets, "of").select(
            "range",
            "source_size",
            "target",
            F.call_function("div", budget, epoch_size).alias("full_epochs"),
            (budget % epoch_size - range_offset).alias("left_for_range"),
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the budget by closed-form water-filling, on one row per source.

        Sources reach their caps in ascending order of cap / weight. For each source, assuming that
        all preceding sources are capped gives a candidate rate of tokens per unit weight. The
        actual rate is the maximum of these.
        """
        global_window = Window.partitionBy()
        weight = F.col("weight")
        cap = F.col("source_size") * self.max_epochs
        cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "of")
        budget = F.sum("source_size").over(global_window) * self.budget_share
        uncapped_weight = F.sum(weight).over(global_window) - _exclusive_prefix_sum(
            weight, cap_window
        )
        rate = F.when(
            weight > 0,
            F.try_divide(
                budget - _exclusive_prefix_sum(cap, cap_window), uncapped_weight
            ),
        )
        share = weight * F.coalesce(F.max("rate").over(global_window), F.lit(0.0))
        target = F.least(cap.cast("double"), share)
        return sources.withColumn("rate", rate).select(
            "of", "source_size", target.alias("target")
        )


def _exclusive_prefix_sum(value: Column | str, window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
