"""Groups of related tags, from how often tags are used on the same question.

Good groups hold more common questions than their tags' overall use would give by chance; the excess,
as a share of all pairs, is the grouping's quality.  Tags move to the group that gains most, then whole
groups move in the same way, until nothing is gained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.session import stored

#: A round counts as progress if it raises the quality by this share.
PROGRESS = 0.02
#: Rounds without progress that end the moves of one level.
PATIENCE = 2


def _choices(nodes: DataFrame, edges: DataFrame, total: int) -> DataFrame:
    """`nodes` with the number they share with their own group (`near`) and the group where they gain most (`next`)."""
    mine = nodes.select(F.col("node").alias("a"), F.col("part").alias("own"), F.col("weight").alias("mine"))
    shared = edges.join(nodes.select(F.col("node").alias("b"), "part"), "b").select("a", "part", "shared")
    choices = shared.union(mine.select("a", "own", F.lit(0).cast("long"))).groupBy("a", "part").agg(F.sum("shared").alias("shared"))
    groups = nodes.groupBy("part").agg(F.sum("weight").alias("all"))
    stays = F.col("part") == F.col("own")
    others = F.col("all") - F.when(stays, F.col("mine")).otherwise(0)
    gain = F.col("shared") - F.col("mine").cast("double") * others / total
    best = choices.join(groups, "part").join(mine, "a").groupBy(F.col("a").alias("node")).agg(
        F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "part"))["part"].alias("next"), F.sum(F.when(stays, F.col("shared"))).alias("near")
    )
    return nodes.join(best, "node")


def _quality(choices: DataFrame, total: int) -> float:
    """Quality of the nodes' present groups; computed in whole numbers, so the order of rows doesn't matter."""
    groups = choices.groupBy("part").agg(F.sum("weight").alias("weight"), F.sum(F.col("inner") + F.col("near")).alias("inner"))
    whole = lambda column: F.col(column).cast("decimal(19)")
    return float(groups.agg(F.sum(whole("inner") * F.lit(total).cast("decimal(19)") - whole("weight") * whole("weight"))).first()[0]) / total**2


def _settle(nodes: DataFrame, edges: DataFrame, total: int) -> tuple[DataFrame, bool]:
    """Let nodes move between groups until that gains little: the best grouping seen, and whether it gained at all.

    Half of the nodes may move each turn, another half every time; if all moved at once, neighbours
    would keep changing places.
    """
    found, first, best, mark, waited, turn = nodes, None, None, None, 0, 0
    while waited < PATIENCE:
        choices = stored(_choices(nodes, edges, total), "tag_moves")
        quality = _quality(choices, total)
        if first is None:
            first = best = mark = quality
        elif quality > mark + max(PROGRESS * abs(mark), 1e-6):
            mark, waited = quality, 0
        else:
            waited += 1
        if quality > best:
            found, best = choices.select(nodes.columns), quality
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        nodes = choices.select("node", F.when(moves, F.col("next")).otherwise(F.col("part")).alias("part"), "weight", "inner")
        turn += 1
    return found, best > first


def group_tags(tags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each tag with its group, named after the group's first tag, and its weight.

    `tags` holds each `tag` once, `pairs` the number of `questions` of each `tag` and `companion`, both ways
    round; a tag's weight is the sum of its numbers.  Tags without companions are groups of their own.
    The work grows with the number of different pairs, not with the questions.
    """
    weights = tags.join(pairs.groupBy("tag").agg(F.sum("questions").alias("weight")), "tag", "left")
    members = stored(weights.select("tag", F.coalesce("weight", F.lit(0)).alias("weight"), F.col("tag").alias("node")), "tag_groups")
    total = members.agg(F.sum("weight")).first()[0]
    if not total:
        return members.select("tag", F.col("tag").alias("tag_group"), "weight")
    nodes = members.where("weight > 0").select("node", F.col("node").alias("part"), "weight", F.lit(0).cast("long").alias("inner"))
    edges = stored(pairs.select(F.col("tag").alias("a"), F.col("companion").alias("b"), F.col("questions").alias("shared")), "tag_pairs")
    while True:
        found, gained = _settle(nodes, edges, total)
        if not gained:
            break
        parts = found.select("node", "part")
        members = stored(members.join(parts, "node", "left").select("tag", "weight", F.coalesce("part", "node").alias("node")), "tag_groups")
        joined = edges.join(parts.toDF("a", "x"), "a").join(parts.toDF("b", "y"), "b").groupBy("x", "y").agg(F.sum("shared").alias("shared"))
        joined = stored(joined.toDF("a", "b", "shared"), "tag_pairs")
        within = joined.where("a = b").select(F.col("a").alias("part"), F.lit(0).cast("long").alias("weight"), F.col("shared").alias("inner"))
        merged = found.select("part", "weight", "inner").union(within).groupBy("part").agg(F.sum("weight").alias("weight"), F.sum("inner").alias("inner"))
        nodes = stored(merged.select(F.col("part").alias("node"), "part", "weight", "inner"), "tag_moves")
        edges = joined.where("a <> b")
    names = members.groupBy("node").agg(F.min("tag").alias("tag_group"))
    return members.join(names, "node").select("tag", "tag_group", "weight")
