"""Mixing sources to target weights in a tree such as domain, language, source.

The token target flows from the root to the leaves.  Each node splits its budget among its
children by weight, but no child gets more than the documents below it can give in the allowed
epochs; what a short child leaves goes to its siblings, and only a subtree that is short as a whole
passes its rest to siblings of an ancestor.  A leaf then takes whole epochs and, of the next one, a
prefix in that epoch's own seeded order.

Only small tables are shuffled: one row per document to find the prefixes, then one row per leaf.
Texts stay where they are, since a document is in the prefix when its order key is at most the
leaf's last key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.storage import stored

#: Documents per slice of a leaf's order; only the slice in which a prefix ends is sorted.
SLICE_DOCUMENTS = 50_000
_SEPARATOR = "\x1f"


def count_words(text: Column) -> Column:
    """Runs without white space: a token count that needs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _paths(levels: Sequence[str | Column]) -> list[Column]:
    """The path from the root down to each level, null and empty names being the same."""
    columns = [F.col(f"`{x}`") if isinstance(x, str) else x for x in levels]
    names = [F.coalesce(x.cast("string"), F.lit("")) for x in columns]
    return [F.concat_ws(_SEPARATOR, *names[:i + 1]) for i in range(len(levels))]


def _weight(path: Column, weights: Mapping[tuple[str, ...], float]) -> Column:
    if not weights:
        return F.lit(1.0)
    pairs = [F.lit(x) for k, v in weights.items() for x in (_SEPARATOR.join(k), float(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), path), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple[str, ...], float],
                 target_tokens: float | None, epochs: int) -> DataFrame:
    """Add ``budget`` to ``leaves``, which has ``path_1`` to ``path_<depth>`` and ``tokens``.

    Leaves that can't be used, for a weight of 0 or no tokens, are left out.
    """
    paths = [f"path_{i + 1}" for i in range(depth)]
    usable = F.lit(True)
    for p in paths:
        usable = usable & (_weight(F.col(p), weights) > 0)
    leaves = leaves.withColumn("room", F.when(usable, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))
    totals = leaves.agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
    root = F.col("tokens") if target_tokens is None else F.lit(float(target_tokens))
    parents = totals.select(F.lit("").alias("parent"), F.least("room", root.cast("double")).alias("given"))
    for i, path in enumerate(paths):
        above = F.col(paths[i - 1]) if i else F.lit("")
        nodes = leaves.groupBy(above.alias("parent"), F.col(path).alias("node")).agg(F.sum("room").alias("room"))
        nodes = nodes.where("room > 0").withColumn("weight", _weight(F.col("node"), weights)).join(parents, "parent")
        # Filled in the order of room per weight, a child is full or gets its weight times the
        # largest rate at which the parent's budget lasts.
        order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("given") - full) / open_weight)
        rate = F.max("rate").over(Window.partitionBy("parent"))
        parents = nodes.withColumn("given", F.greatest(F.lit(0.0), F.least("room", F.col("weight") * rate))).select(
            F.col("node").alias("parent"), "given")
    return leaves.drop("room").join(
        parents.select(F.col("parent").alias(paths[-1]), F.col("given").alias("budget")), paths[-1])


def _key(identity: Column, epoch: Column, seed: int) -> Column:
    """A document's place in an epoch's order, evenly spread over 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), identity), 2)


def mix(docs: DataFrame, levels: Sequence[str | Column], weights: Mapping[tuple[str, ...], float],
        target_tokens: float | None = None, epochs: int = 2, seed: int = 42,
        tokens: Column | None = None, epoch_name: str = "mix_epoch") -> DataFrame:
    """Choose documents so that the tree of ``levels`` meets ``weights``.

    ``docs`` needs ``doc_id`` and ``text``.  ``levels`` names its columns, or gives expressions over
    them, outermost first.  ``weights``
    maps paths such as ``("web", "en")`` to their weight among siblings; others weigh 1, and 0
    leaves a subtree out.  ``target_tokens`` defaults to the tokens in ``docs``.  ``tokens`` counts
    them, by default as words.

    Returns the rows of ``docs`` with all columns and ``epoch_name``, counted from 1, in place of a
    column of that name: a document that is taken in two epochs gives two rows.  Other columns stay
    as they are, whatever their names.  Each leaf's last document may exceed its budget.
    Null names are one leaf with empty names; rows alike in id and text are taken together; texts
    without tokens cost nothing and follow their place in the order.  A tree without tokens, such
    as an empty table, gives no rows.
    """
    tokens = count_words(F.col("text")) if tokens is None else tokens
    identity = F.xxhash64(F.col("doc_id"), F.col("text"))
    paths = {f"path_{i + 1}": p for i, p in enumerate(_paths(levels))}
    leaf = f"path_{len(levels)}"
    sizes = stored(docs.select(*(p.alias(n) for n, p in paths.items()), identity.alias("identity"),
                               tokens.alias("tokens")), "mix-sizes")
    leaves = sizes.groupBy(*paths).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).where("tokens > 0")
    plan = leaf_budgets(leaves, len(levels), weights, target_tokens, epochs).select(
        F.col(leaf).alias("mix_leaf"), F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("whole"),
        F.ceil(F.col("documents") / SLICE_DOCUMENTS).alias("slices"), "budget", "tokens")
    plan = stored(plan.withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")).drop("budget", "tokens"), "mix-plan")

    keyed = sizes.select(F.col(leaf).alias("mix_leaf"), "identity", "tokens").join(plan.where("rest >= 1"), "mix_leaf")
    keyed = keyed.withColumn("key", _key(F.col("identity"), F.col("whole") + 1, seed))
    keyed = keyed.withColumn("slice", F.floor(F.col("key") / F.lit(float(2**62)) * F.col("slices")))
    slices = keyed.groupBy("mix_leaf", "slice").agg(F.sum("tokens").alias("size"))
    earlier = Window.partitionBy("mix_leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    ending = keyed.join(slices, ["mix_leaf", "slice"]).where("before < rest and before + size >= rest")
    so_far = Window.partitionBy("mix_leaf", "slice").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = ending.withColumn("taken", F.col("before") + F.coalesce(F.sum("tokens").over(so_far), F.lit(0))).where(
        "taken < rest").groupBy("mix_leaf").agg(F.max("key").alias("last_key"))
    cuts = stored(plan.join(last, "mix_leaf", "left").select(
        "mix_leaf", F.col("whole").alias("mix_whole"), F.coalesce("last_key", F.lit(-1)).alias("mix_last")), "mix-cuts")

    # Inside a struct, no column of the documents can clash with those of the plan.
    chosen = docs.select(F.struct("*").alias("document"), _paths(levels)[-1].alias("mix_leaf"), identity.alias("identity"))
    copies = F.col("mix_whole") + (_key(F.col("identity"), F.col("mix_whole") + 1, seed) <= F.col("mix_last")).cast("int")
    chosen = chosen.join(cuts, "mix_leaf").select("document", copies.cast("int").alias("copies")).where("copies > 0")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch")).select(
        *(F.col(f"document.`{c}`") for c in docs.columns if c.lower() != epoch_name.lower()), F.col("epoch").alias(epoch_name))
