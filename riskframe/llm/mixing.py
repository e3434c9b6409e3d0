"""Mix sources to target weights using hierarchical token budgets.

Documents are grouped into the leaves of a tree, typically by domain, language and source. The token
budget is allocated top-down in proportion to sibling weights. If a node cannot fill its allocation
within the allowed epochs, the shortfall is redistributed to its siblings; only what they cannot
cover goes to the parent's siblings. Each leaf then samples its documents in a seeded order, epoch
by epoch, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.documents import document_key, unique_column_name, words
from riskframe.operators.skew import join_skewed, sum_preceding
from riskframe.storage.scratch import frees_scratch, materialize

# Sort key bits resolved per pass when searching for the cutoff of a leaf's final epoch.
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that names a document's node, and the nodes' weights.

    A weight is looked up by the node's path (``"web/en"``), then by its name (``"en"``), and falls
    back to ``default``. Only ratios between siblings matter. A weight of zero excludes a node.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0


@dataclass(frozen=True)
class Mixture:
    """Configuration of a mixture's tree levels and token budget.

    The total budget is ``tokens`` if set, and otherwise ``share`` times the corpus token count.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            w for level in self.levels for w in (*level.weights.values(), level.default)
        ]
        if (
            not self.levels
            or min(*weights, self.tokens or 0, self.share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a mixture needs a level, and no weight or budget may be negative"
            )

    def path(self) -> Column:
        """Return a document's node names from root to leaf, replacing nulls with empty strings."""
        columns = (level.column for level in self.levels)
        names = (
            F.col(column) if isinstance(column, str) else column for column in columns
        )
        return F.array([F.coalesce(name.cast("string"), F.lit("")) for name in names])


def _lookup_weight(level: MixtureLevel) -> Column:
    entries = [
        F.lit(x)
        for name, weight in level.weights.items()
        for x in (name, float(weight))
    ]
    weights = F.create_map(entries).cast("map<string,double>")
    keys = F.array_join("path", "/"), F.element_at("path", -1)
    return F.coalesce(
        *(F.try_element_at(weights, key) for key in keys), F.lit(level.default)
    )


def _allocate_budget(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Allocate each child its weight times a common rate, capped at its capacity (water-filling).

    Children are ordered by capacity-to-weight ratio. Each child's candidate rate is the one that
    exhausts the parent's budget if all preceding children are at capacity. The common rate is the
    maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(ordered_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        ordered_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        children.join(parents.select(F.col("path").alias("parent"), "budget"), "parent")
        .withColumn("rate", (F.col("budget") - preceding_capacity) / remaining_weight)
        .withColumn(
            "budget",
            F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")),
        )
    )


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``path``, available ``tokens`` and ``budget``, rounded to whole tokens.

    Leaves with no tokens or zero weight are excluded. The total budget is capped at the capacity of
    the whole tree.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(mixture.max_epochs))
    tiers = []
    for depth, level in reversed(list(enumerate(mixture.levels))):
        tier = nodes.withColumns(
            {"weight": _lookup_weight(level), "parent": F.slice("path", 1, depth)}
        )
        tiers.append(tier.filter("weight > 0 and capacity > 0"))
        parent = F.col("parent").alias("path")
        nodes = tiers[-1].groupBy(parent).agg(F.sum("capacity").alias("capacity"))

    target_tokens = mixture.tokens
    if target_tokens is None:
        target_tokens = mixture.share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    nodes = nodes.withColumn("budget", F.least("capacity", F.lit(float(target_tokens))))
    for tier in reversed(tiers):
        nodes = _allocate_budget(tier, nodes)
    return nodes.select(
        "path", "tokens", F.round("budget").cast("long").alias("budget")
    )


def _epoch_sort_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's seeded, non-negative sort key within an epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_hash), 1)


def _find_epoch_cutoffs(
    sizes: DataFrame, plan: DataFrame, max_leaf_docs: int, seed: int
) -> DataFrame:
    """Find the sort key (``last_turn``) at which each leaf's final epoch reaches ``wanted`` tokens.

    Radix selection avoids sorting any leaf. Each pass sums tokens by the next bits of the sort key
    and narrows the search to the bucket containing the cutoff, until that bucket holds a few
    hundred documents.
    """
    n_passes = max(0, ceil(log2(max(max_leaf_docs, 1)) / _BITS_PER_PASS) - 1)
    shifts = [63 - _BITS_PER_PASS * i for i in range(n_passes + 1)]
    cutoffs = plan.filter("wanted > 0").select(
        "path", "epochs", "wanted", F.lit(0).alias("prefix")
    )
    sort_key = _epoch_sort_key(F.col("identity"), F.col("epochs"), seed)
    for prev_shift, shift in zip(shifts, [*shifts[1:], 0]):
        cutoffs = (
            join_skewed(sizes, cutoffs, ["path"], spread_by="identity")
            .filter(F.shiftright(sort_key, prev_shift) == F.col("prefix"))
            .groupBy(
                "path",
                "epochs",
                "wanted",
                F.shiftright(sort_key, shift).alias("prefix"),
            )
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn(
                "wanted", F.col("wanted") - sum_preceding("tokens", ["path"], "prefix")
            )
            .filter("wanted > 0 and wanted <= tokens")
            .drop("tokens")
        )
    return cutoffs.select("path", F.col("prefix").alias("last_turn"))


@frees_scratch
def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    epoch: str = "epoch",
) -> DataFrame:
    """Return the mixed corpus, with each row once per zero-based ``epoch`` in which it is sampled.

    ``tokens`` is a document's size and defaults to its word count. Null sizes, negative sizes and
    null texts count as zero. Documents are never split, so each leaf ends with the document that
    reaches its budget. Duplicate rows share a sort key and are selected together. Null node names
    form one node. Sampling depends only on the seed and the rows, and an existing ``epoch`` column
    is overwritten. Texts are shuffled only if there are too many leaves to broadcast their budgets.
    """
    size = F.greatest(
        (F.size(words()) if tokens is None else tokens).cast("long"), F.lit(0)
    )
    doc_hash = F.xxhash64(document_key())
    raw_sizes = docs.select(mixture.path(), doc_hash, size)
    sizes = materialize(raw_sizes.toDF("path", "identity", "tokens"))
    leaves = materialize(
        sizes.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
        )
    )
    plan = materialize(
        compute_leaf_budgets(leaves.drop("documents"), mixture).selectExpr(
            "path", "budget div tokens as epochs", "budget % tokens as wanted"
        )
    )
    max_leaf_docs = leaves.agg(F.max("documents")).first()[0] or 0
    plan = plan.join(
        _find_epoch_cutoffs(sizes, plan, max_leaf_docs, mixture.seed), "path", "left"
    )

    path_name = unique_column_name(docs, "path")
    quota_name = unique_column_name(docs, "quota")
    quotas = plan.select(
        F.col("path").alias(path_name),
        F.struct("epochs", "last_turn").alias(quota_name),
    )
    joined = join_skewed(
        docs.withColumn(path_name, mixture.path()),
        quotas,
        [path_name],
        spread_by="doc_id",
    )
    epochs = F.col(quota_name)["epochs"]
    cutoff = F.col(quota_name)["last_turn"]
    n_copies = epochs + F.when(
        _epoch_sort_key(doc_hash, epochs, mixture.seed) <= cutoff, 1
    ).otherwise(0)
    epoch_indices = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies.cast("int") - 1))
    return joined.withColumn(epoch, F.explode(epoch_indices)).drop(
        path_name, quota_name
    )
