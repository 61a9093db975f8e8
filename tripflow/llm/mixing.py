"""Mixing of documents to target weights over a tree such as domain, language, source.

A token budget runs down the tree. Siblings share their parent's budget by
weight; one that has too little text gives what it cannot fill to its siblings,
and only what none of them can take is missing further up. Each leaf then takes
its budget as whole epochs over its documents and a prefix of one more, in an
order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, free_names, quoted

#: Documents of a leaf whose order is settled in one task.
PER_BUCKET = 50_000
#: Bytes up to which the leaves' budgets are sent to every task, so that no source's texts must meet in one.
SENT = 32 << 20


def word_count(text: Column) -> Column:
    """Number of words between white space, the default measure of a document's tokens."""
    return F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)).cast("bigint")


def share_out(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """leaves (levels, supply) with the column `budget` that each leaf gets of the whole.

    weights has relative weights of values by level; a value that isn't named
    weighs 1 and one of weight 0 gets nothing. No leaf gets more than its supply.
    """
    closed = F.lit(False)
    for level in levels:
        closed |= F.col(level).isin([value for value, w in weights.get(level, {}).items() if w <= 0])
    # text below a weight of 0 can't be taken, so no node above it gets budget for it
    out = leaves.withColumn("budget", F.lit(float(budget))).withColumn("open", F.when(closed, 0.0).otherwise(F.col("supply")))
    for depth, level in enumerate(levels):
        above, node = list(levels[:depth]), list(levels[: depth + 1])
        named = [F.when(F.col(level) == value, F.lit(float(w))) for value, w in weights.get(level, {}).items()]
        nodes = out.groupBy(*node).agg(F.sum("open").alias("holds"), F.first("budget").alias("given"))
        nodes = nodes.withColumn("weight", F.coalesce(*named, F.lit(1.0))).where("weight > 0 and holds > 0")
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("holds") / F.col("weight"), level)
        fuller = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(0, Window.unboundedFollowing)
        # tokens per unit of weight once all siblings up to this one are full; the most generous level holds
        rate = (F.col("given") - F.coalesce(F.sum("holds").over(fuller), F.lit(0))) / F.sum("weight").over(rest)
        nodes = nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(siblings))
        nodes = nodes.select(*node, F.least(F.col("holds"), F.col("rate") * F.col("weight")).alias("got"))
        out = out.join(nodes, node, "left").withColumn("budget", F.coalesce("got", F.lit(0.0))).drop("got")
    return out.drop("open")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Rows of docs that the mix takes, with the column `copies`: how many times it takes them.

    levels names the tree's levels from the top with the expression of each; a
    null value is the group '(none)'. The budget is budget_share of all tokens.
    A leaf repeats its documents up to max_epochs times. Its last epoch stops
    before the document that would exceed its budget, so it may fall short by
    less than one document. Rows with equal id and text are taken together.
    Texts without tokens cost nothing and come along with what surrounds them.
    """
    names = [f"level{i}" for i in range(len(levels))]
    weights = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    path = [F.coalesce(column.cast("string"), F.lit("(none)")).alias(name) for name, column in zip(names, levels.values())]
    text = quoted(text_column)
    draw = F.xxhash64(F.lit(seed), quoted(id_column).cast("string"), text)
    sizes = cut(docs.select(*path, draw.alias("draw"), (word_count(text) if tokens is None else F.coalesce(tokens, F.lit(0))).cast("bigint").alias("tokens")))
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    space = F.sum(sum((F.octet_length(name) for name in names), F.lit(64)))
    total, size = (x or 0 for x in leaves.agg(F.sum("tokens"), space).first())
    sent = F.broadcast if size <= SENT else (lambda df: df)
    supplied = leaves.withColumn("supply", F.col("tokens").cast("double") * max_epochs)
    budgets = share_out(supplied, names, weights, total * budget_share)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1))
    budgets = cut(
        budgets.withColumn("epochs", whole.cast("int"))
        .withColumn("left", F.round(F.col("budget") - F.col("epochs") * F.col("tokens"), 3))
        .withColumn("buckets", F.ceil(F.col("documents") / PER_BUCKET))
        .select(*names, "epochs", "left", "buckets")
    )

    # the partial epoch has an order of its own, cut where the leaf's remaining budget ends
    turn = F.xxhash64("draw", "epochs")
    bucket = F.floor((turn / 2.0**64 + 0.5) * F.col("buckets"))
    drawn = sizes.join(sent(budgets.where("left > 0")), names).withColumn("turn", turn).withColumn("bucket", bucket)
    filled = drawn.groupBy(*names, "bucket").agg(F.sum("tokens").alias("in_bucket"))
    so_far = F.sum("in_bucket").over(Window.partitionBy(*names).orderBy("bucket"))
    filled = filled.withColumn("before", so_far - F.col("in_bucket"))
    edge = drawn.join(filled, [*names, "bucket"]).where("before <= left and before + in_bucket > left")
    within = Window.partitionBy(*names, "bucket").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    past = edge.withColumn("upto", F.col("before") + F.sum("tokens").over(within)).where("upto > left")
    ends = past.groupBy(*names).agg(F.min("turn").alias("stop"))
    rules = budgets.join(ends, names, "left")

    own = free_names(docs, *names, "draw", "epochs", "left", "buckets", "stop", "copies")
    rules = rules.toDF(*own[: len(names)], *own[-5:-1])
    draw_name, epochs, left, stop, copies = own[len(names)], own[-5], own[-4], own[-2], own[-1]
    tagged = docs.select("*", *(p.alias(n) for p, n in zip(path, own)), draw.alias(draw_name))
    partial = (F.col(left) > 0) & (F.xxhash64(draw_name, epochs) < F.coalesce(F.col(stop), F.lit(2**63 - 1)))
    taken = tagged.join(sent(rules), own[: len(names)]).withColumn(copies, F.col(epochs) + F.coalesce(partial, F.lit(False)).cast("int"))
    return taken.where(F.col(copies) > 0).select(*(quoted(c) for c in docs.columns), copies)
