"""Sample sources to match target mixture weights, using only DataFrame operations.

Documents are grouped into a hierarchy, such as domain, language, source. The token budget is
allocated top-down by weight. A node's shortfall is redistributed to its siblings, and propagates
to the parent level only when they are exhausted too. Each leaf then samples full epochs of its
documents, plus a partial final epoch taken in seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import all_of
from caretrail.llm.frames import join_results, stored, total
from caretrail.operators.joins import lookup


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: a column and the weights of its values relative to their siblings.

    Each key is either a value or a tuple of ancestor values followed by the value. A tuple key
    applies only under that parent. Unlisted values, including null, default to ``others``.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Sequence[str]) -> Column:
        """Return the node weight for the ``path`` columns, using the longest matching key."""
        weights_by_key = {
            key if isinstance(key, tuple) else (key,): w
            for key, w in self.weights.items()
        }
        weight = F.lit(float(self.others))
        for key in sorted(weights_by_key, key=len):
            matches_key = all_of(
                F.col(name) == value for name, value in zip(path[::-1], key[::-1])
            )
            weight = F.when(matches_key, float(weights_by_key[key])).otherwise(weight)
        return weight


def count_words(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text_col, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``total_tokens`` (default: the corpus size) according to the weights in ``levels``.

    Returns a document's row once per zero-based ``epoch`` in which it is sampled, with its
    ``n_tokens`` and a random sort key, ``draw``. No document is sampled more than ``max_epochs``
    times; a larger budget is capped. Documents are never split, so a leaf may exceed its budget
    by less than one document. ``tokens`` is the document size and defaults to the word count.

    Rows with a null id, with no tokens (null, empty or blank text) or under a zero-weight node are
    never sampled. A null level value forms its own node. Rows sharing an id are sampled together
    as one document, using their minimum (leaf, token count). Ties in ``draw`` are broken by id.
    Existing columns with the same names as the added ones are overwritten. Empty input returns
    no rows.
    """
    if max_epochs < 1 or not levels or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    leaf_cols = _path(len(levels))
    projected_df = docs.select(
        "doc_id",
        *(
            F.col(level.column).cast("string").alias(name)
            for level, name in zip(levels, leaf_cols)
        ),
        (count_words() if tokens is None else tokens).cast("long").alias("n_tokens"),
    )
    doc_sizes_df = stored(
        projected_df.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(F.struct(*leaf_cols, "n_tokens")).alias("least"))
        .select("doc_id", "least.*")
        .filter(F.col("n_tokens") > 0)
    )
    leaf_stats_df = stored(
        doc_sizes_df.groupBy(leaf_cols).agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
        )
    )
    if total_tokens is None:
        total_tokens = total(leaf_stats_df, F.col("supply"))
    budgets_df = stored(
        allocate_leaf_budgets(leaf_stats_df, levels, total_tokens, max_epochs)
    )
    sampled_df = _sample_documents(
        lookup(doc_sizes_df, budgets_df, leaf_cols, "inner", nulls_match=True),
        leaf_cols,
        seed,
    )
    return join_results(docs, sampled_df, "inner")


def allocate_leaf_budgets(
    leaf_stats_df: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Add a ``budget`` to each leaf (``level_0``, ..., ``supply``), dropping zero-weight leaves.

    A node's capacity is the total number of tokens its leaves can supply. Allocating top-down,
    capped by capacity, keeps a shortfall among siblings as long as any has tokens left.
    """
    paths = [_path(depth + 1) for depth in range(len(levels))]
    eligible_df = leaf_stats_df.filter(
        all_of(level.weight(path) > 0 for level, path in zip(levels, paths))
    )
    budgets_df = None
    for level, path in zip(levels, paths):
        nodes_df = eligible_df.groupBy(path).agg(
            (F.sum("supply") * max_epochs).alias("capacity")
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("budget", F.lit(total_tokens).cast("long"))
        else:
            nodes_df = lookup(nodes_df, budgets_df, path[:-1], nulls_match=True)
        budgets_df = _allocate_budget(
            nodes_df.withColumn("weight", level.weight(path)), path
        )
    return lookup(eligible_df, budgets_df, paths[-1], nulls_match=True)


def _path(depth: int) -> list[str]:
    return [f"level_{i}" for i in range(depth)]


def _allocate_budget(nodes_df: DataFrame, path: Sequence[str]) -> DataFrame:
    """Replace the parent ``budget`` on each node with the node's integer share of it.

    Uses water-filling: siblings get ``min(capacity, rate * weight)`` at the rate that uses up the
    budget. With siblings sorted in saturation order, each gives a lower bound on that rate: the
    budget left after its predecessors, divided by the remaining weight. The rate is the maximum.
    """
    sibling_window = Window.partitionBy(F.struct(F.lit("root"), *path[:-1]))
    saturation_order = [F.col("capacity") / F.col("weight"), F.col(path[-1])]
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(*saturation_order)
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(column.desc() for column in saturation_order))
    )
    rates_df = nodes_df.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    exact_share = F.least(
        "capacity", F.max("rate").over(sibling_window) * F.col("weight")
    )
    shares_df = rates_df.withColumns(
        {"whole": F.floor(exact_share), "fraction": exact_share % 1}
    )

    # Distribute the tokens left after rounding down by the largest remainder method.
    leftover_tokens = F.col("budget") - F.sum("whole").over(sibling_window)
    has_capacity = F.col("whole") < F.col("capacity")
    remainder_rank = F.row_number().over(
        sibling_window.orderBy(has_capacity.desc(), F.desc("fraction"), path[-1])
    )
    budget = F.col("whole") + (has_capacity & (remainder_rank <= leftover_tokens)).cast(
        "long"
    )
    return shares_df.select(*path, budget.alias("budget"))


def _sample_documents(
    docs: DataFrame, leaf_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return one row per document and epoch sampled within the leaf's budget.

    To avoid sorting a whole leaf of n documents, its final epoch is split into sqrt(n) hash-range
    buckets. Token offsets combine a running sum over bucket totals with one within each bucket.
    """

    def epoch_hash(epoch_col: str) -> Column:
        return F.xxhash64(
            F.lit(seed), F.col(epoch_col).cast("long"), F.col("doc_id").cast("long")
        )

    bucketed_df = docs.withColumn("n_epochs", F.expr("budget div supply")).withColumn(
        "range", F.floor((epoch_hash("n_epochs") / 2.0**64 + 0.5) * F.sqrt("n_docs"))
    )
    bucket_stats_df = bucketed_df.groupBy(*leaf_cols, "range").agg(
        F.sum("n_tokens").alias("size")
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy(*leaf_cols).orderBy("range")
    ) - F.col("size")
    bucket_stats_df = bucket_stats_df.select(
        *leaf_cols, "range", bucket_offset.alias("before_range")
    )

    bucket_window = Window.partitionBy(*leaf_cols, "range").orderBy(
        epoch_hash("n_epochs"), "doc_id"
    )
    token_offset = (
        F.col("before_range")
        + F.sum("n_tokens").over(bucket_window)
        - F.col("n_tokens")
    )
    in_partial_epoch = token_offset < F.col("budget") % F.col("supply")
    return (
        lookup(bucketed_df, bucket_stats_df, [*leaf_cols, "range"], nulls_match=True)
        .withColumn(
            "n_epochs", (F.col("n_epochs") + in_partial_epoch.cast("int")).cast("int")
        )
        .filter(F.col("n_epochs") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("n_epochs") - 1)))
        .select("doc_id", "epoch", "n_tokens", epoch_hash("epoch").alias("draw"))
    )
