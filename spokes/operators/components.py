"""Connected components of a graph given as a table of links.

Members of a group are linked to the group's smallest member (a star), so a group of m
members gives m links, not m*m.  Components are found by contraction: in each round
every node picks, from itself and its neighbours, the one that comes first in a random
order, and the links are redrawn between the picked nodes.  Links inside a picked
neighbourhood vanish, so the link table shrinks by a constant factor per round whatever
the shape of the graph, and the work ends when no link is left.  Afterwards the picks
are followed back to the original nodes.

Each round writes its picks and its remaining links to the shared checkpoint folder, so
a lost executor costs part of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize


def star_edges(memberships: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Links (src, dst) from each member of a group to the group's smallest member."""
    centers = memberships.groupBy(*group_cols).agg(F.min(node).alias("__center"))
    linked = lookup_join(memberships.select(*group_cols, node), centers, group_cols,
                         how="inner", null_safe=True)
    return (linked.where(F.col(node) != F.col("__center"))
            .select(F.col(node).alias("src"), F.col("__center").alias("dst")))


def _pick_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """(node, pick): the first of the node and its neighbours in this turn's random order."""
    def placed(column: str):
        return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("place"), F.col(column).alias("id"))

    ends = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), placed("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), placed("src").alias("other")))).alias("e")).select("e.*")
    first = ends.groupBy("node").agg(F.min("other").alias("other"))
    return first.select("node", F.least("other", placed("node"))["id"].alias("pick"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst; undirected).

    ``component`` is the smallest node reachable.  Nodes without a link to another node
    are not returned.  Links with a NULL end are ignored.
    """
    links = materialize(links.where(F.col("src") != F.col("dst")).select("src", "dst"))
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        picks = materialize(_pick_neighbours(links, len(rounds)))
        src = picks.select(F.col("node").alias("src"), F.col("pick").alias("a"))
        dst = picks.select(F.col("node").alias("dst"), F.col("pick").alias("b"))
        moved = links.join(src, "src").join(dst, "dst").where("a != b")
        links = materialize(moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
                            .distinct())
        rounds.append(picks)
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("pick"), F.col("pick").alias("last"))
        found = (rounds.pop().join(later, "pick", "left")
                 .select("node", F.coalesce("last", "pick").alias("pick")))
    found = materialize(found)
    smallest = found.groupBy("pick").agg(F.min("node").alias("component"))
    return found.join(smallest, "pick").select("node", "component")
