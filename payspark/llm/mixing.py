"""Mixing sources to target weights: a token budget is handed down a tree of groups, and each leaf
fills its share with a prefix of its documents in seeded random order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .settle import beside, settle

#: Documents of a leaf are ordered by a hash; only one of these many slices of the hash range, the
#: one in which the prefix ends, has to be put in order.
SLICE_BITS = 12
JOINT = "\x1f"


def word_count(text: str) -> Column:
    """Words of a text, as its size in tokens; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[Sequence[str], float],
    tokens: Column,
    doc_id: str = "doc_id",
    budget_share: float = 1.0,
    most_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows of the mixture with an added column `epoch`, counted from 0.

    `levels` names the tree's levels from the top, each a column over `docs`. `weights` gives a
    path from the top its weight among its siblings, by default 1. The budget is `budget_share` of
    all tokens. A group that cannot use its share, even by repeating its documents `most_epochs`
    times, leaves the rest to its siblings by their weights, and only what they cannot use goes
    back up. A leaf takes whole epochs and then, in seeded order, the longest run of whole
    documents that fits.

    Null level values form a group of their own, named by the empty string. A leaf without tokens
    adds nothing. Rows that are equal in id stay or go together. A column
    named `epoch` is replaced; an empty table gives no rows.
    """
    names = [f"mix {name}" for name in levels]
    placed = docs.withColumns(
        {f"mix {name}": F.coalesce(at.cast("string"), F.lit("")) for name, at in levels.items()}
    ).withColumn("mix order", F.xxhash64(F.lit(seed), F.col(doc_id)))
    slim = placed.select(
        *names,
        F.col("mix order").alias("order"),
        F.shiftrightunsigned("mix order", 64 - SLICE_BITS).alias("slice"),
        tokens.alias("tokens"),
    )
    slices = settle(slim.groupBy(*names, "slice").agg(F.sum("tokens").alias("tokens")))
    leaves = slices.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = settle(share_out(leaves, names, weights, budget_share, most_epochs))
    whole = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    plan = budgets.where("tokens > 0").select(
        *names, whole.alias("mix whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")
    )
    cuts = beside(settle(prefix_ends(slim, slices, plan, names)))
    in_prefix = F.coalesce(F.col("mix order") <= F.col("mix last"), F.lit(False))
    copies = F.col("mix whole") + in_prefix.cast("int")
    chosen = placed.join(cuts, names).withColumn("mix copies", copies).where("`mix copies` > 0")
    return chosen.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("mix copies") - 1))
    ).select(*(f"`{name}`" for name in docs.columns if name != "epoch"), "epoch")


def share_out(
    leaves: DataFrame,
    names: list[str],
    weights: Mapping[Sequence[str], float],
    budget_share: float,
    most_epochs: int,
) -> DataFrame:
    """Leaves with their `budget`. At each node the children share one level of budget per weight,
    just high enough that together they use what the node has."""
    given = {JOINT.join(path): float(weight) for path, weight in weights.items()}
    known = F.create_map(*(F.lit(x) for pair in given.items() for x in pair)) if given else None
    leaves = leaves.withColumn("mix root", F.lit(""))
    budgets = leaves.groupBy("mix root").agg((F.sum("tokens") * budget_share).alias("budget"))
    for depth in range(1, len(names) + 1):
        path, parent = ["mix root", *names[:depth]], ["mix root", *names[: depth - 1]]
        nodes = leaves.groupBy(*path).agg(
            F.sum("tokens").alias("tokens"), (F.sum("tokens") * most_epochs).alias("most")
        )
        named = F.concat_ws(JOINT, *names[:depth])
        weight = F.coalesce(known[named], F.lit(1.0)) if given else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight).where("weight > 0").join(budgets, parent)
        siblings = Window.partitionBy(*parent)
        by_need = siblings.orderBy(F.col("most") / F.col("weight"), *path)
        before = F.coalesce(
            F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        heavier = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        level = (F.col("budget") - before) / heavier
        budgets = (
            nodes.withColumn("level", level)
            .withColumn("level", F.max("level").over(siblings))
            .select(
                *path,
                "tokens",
                F.least(F.col("most"), F.col("weight") * F.col("level")).alias("budget"),
            )
        )
        budgets = budgets if depth == len(names) else budgets.drop("tokens")
    return budgets


def prefix_ends(
    slim: DataFrame, slices: DataFrame, plan: DataFrame, names: list[str]
) -> DataFrame:
    """Leaves with `mix whole` epochs and `mix last`, the last hash of the prefix that fills their `rest`."""
    # Hashes are ordered as signed numbers, slices as unsigned ones; shift slices to agree.
    half = 1 << (SLICE_BITS - 1)
    signed = F.when(F.col("slice") >= half, F.col("slice") - 2 * half).otherwise(F.col("slice"))
    so_far = Window.partitionBy(*names).orderBy(signed)
    start = F.col("end") - F.col("tokens")
    ends = (
        slices.withColumn("end", F.sum("tokens").over(so_far))
        .join(plan, names)
        .where(F.col("end") > F.col("rest"))
        .groupBy(*names, "mix whole", "rest")
        .agg(F.min(F.struct(signed.alias("at"), "slice", start.alias("start"))).alias("cut"))
        .select(*names, "mix whole", "rest", "cut.slice", "cut.start", "cut.at")
    )
    ends = settle(ends)
    inside = slim.join(beside(ends), [*names, "slice"])
    running = Window.partitionBy(*names).orderBy("order")
    fitting = (
        inside.groupBy(*names, "rest", "start", "order")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("end", F.col("start") + F.sum("tokens").over(running))
        .where(F.col("end") <= F.col("rest"))
        .groupBy(*names)
        .agg(F.max("order").alias("last"))
    )
    # Without a fitting document in its slice the prefix ends where the slice begins.
    first = F.shiftleft(F.col("at").cast("long"), 64 - SLICE_BITS)
    before = F.when(F.col("at") == -half, F.lit(None)).otherwise(first - 1)
    return ends.join(fitting, names, "left").select(
        *names, "mix whole", F.coalesce("last", before).alias("mix last")
    )
