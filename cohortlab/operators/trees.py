"""Spanning trees over small weighted graphs held as DataFrames.

``maximum_spanning_forest`` runs Borůvka's algorithm: in every round each
component picks its best outgoing edge under a strict total order, and the
picked edges merge components. The result equals Kruskal's greedy choice for
the same order. ``orient_tree`` roots each tree with an Euler tour and list
ranking by pointer jumping. Both take a logarithmic number of rounds, each a
few joins; the round results are written and read back to keep plans short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources import store


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result as a table in the shared output folder.

    Reading a written table back starts the next round from a fresh scan. A
    Dataset checkpoint would also cut the lineage, but it keeps the inferred
    constraints of the plan it came from, and those grow with every round of
    pointer jumping until planning dominates the run.
    """
    return store.write_table(df, "stages/tree_rounds")


def _edge_key() -> F.Column:
    # Smaller is better: larger weight first, then (a, b) ascending.
    return F.struct((-F.col("w")).alias("nw"), F.col("a"), F.col("b"))


def _resolve_labels(parent: DataFrame, rounds: int) -> DataFrame:
    """Follow parent pointers to their roots by pointer jumping."""
    for _ in range(rounds):
        p2 = parent.alias("x").join(parent.alias("y"), F.col("x.parent") == F.col("y.node")).select(
            F.col("x.node").alias("node"), F.col("y.parent").alias("parent")
        )
        parent = _cut(p2)
    return parent


def maximum_spanning_forest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges (a, b, w) of the maximum spanning forest.

    ``nodes`` has a ``node`` column; ``edges`` has ``a < b`` and weight ``w``.
    Ties in ``w`` go to the smaller ``(a, b)``.
    """
    n = nodes.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    comp = _cut(nodes.select("node", F.col("node").alias("comp")))
    edges = _cut(edges.select("a", "b", "w"))
    chosen_parts = []
    for _ in range(rounds):
        e = (
            edges.join(comp.select(F.col("node").alias("a"), F.col("comp").alias("ca")), "a")
            .join(comp.select(F.col("node").alias("b"), F.col("comp").alias("cb")), "b")
            .where(F.col("ca") != F.col("cb"))
        )
        cand = e.select(F.col("ca").alias("c"), F.col("cb").alias("other"), _edge_key().alias("k")).unionByName(
            e.select(F.col("cb").alias("c"), F.col("ca").alias("other"), _edge_key().alias("k"))
        )
        best = cand.groupBy("c").agg(F.min(F.struct("k", "other")).alias("m")).select(
            "c", F.col("m.other").alias("other"), F.col("m.k.a").alias("a"), F.col("m.k.b").alias("b"), (-F.col("m.k.nw")).alias("w")
        )
        best = _cut(best)
        n_comp = best.count()
        if n_comp == 0:
            break
        chosen_parts.append(best.select("a", "b", "w").distinct())
        # Hooking: each component points to its partner; a mutual pair keeps the smaller label as root.
        mutual = best.alias("p").join(best.alias("q"), F.col("p.other") == F.col("q.c"), "left").select(
            F.col("p.c").alias("node"),
            F.when((F.col("q.other") == F.col("p.c")) & (F.col("p.c") < F.col("p.other")), F.col("p.c"))
            .otherwise(F.col("p.other"))
            .alias("parent"),
        )
        labels = comp.select(F.col("comp").alias("node")).distinct()
        parent = labels.join(mutual, "node", "left").select(
            "node", F.coalesce(F.col("parent"), F.col("node")).alias("parent")
        )
        parent = _resolve_labels(_cut(parent), max(1, math.ceil(math.log2(max(n_comp, 2)))))
        comp = _cut(
            comp.join(parent.select(F.col("node").alias("comp"), F.col("parent").alias("new")), "comp").select(
                "node", F.col("new").alias("comp")
            )
        )
    if not chosen_parts:
        return edges.limit(0)
    out = chosen_parts[0]
    for p in chosen_parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def orient_tree(tree: DataFrame, root_of: DataFrame) -> DataFrame:
    """Direct the edges (a, b, w) of a forest away from each tree's root.

    ``root_of`` maps every ``node`` to its tree's ``root``. Returns (parent, child, w).
    Builds the Euler tour (each edge as two arcs; after arriving at v from u the
    tour leaves v by the arc following v->u in v's neighbour order), cuts it at
    the root, ranks arcs by pointer jumping, and orients each edge by which of
    its arcs comes first.
    """
    arcs = tree.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        tree.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    w_src = Window.partitionBy("src").orderBy("dst")
    arcs = arcs.withColumn("pos", F.row_number().over(w_src)).withColumn(
        "deg", F.count(F.lit(1)).over(Window.partitionBy("src"))
    )
    arcs = _cut(arcs)
    n_arcs = arcs.count()
    if n_arcs == 0:
        return tree.select(F.col("a").alias("parent"), F.col("b").alias("child"), "w").limit(0)
    # The arc leaving v after v->u: position pos(v->u) % deg(v) + 1 among v's arcs.
    back = arcs.select(
        F.col("dst").alias("src_u"), F.col("src").alias("v"), "pos", "deg"
    ).withColumn("next_pos", F.col("pos") % F.col("deg") + 1)
    nxt = arcs.select(F.col("src").alias("v"), F.col("pos").alias("next_pos"), F.col("dst").alias("next_dst"))
    succ = back.join(nxt, ["v", "next_pos"]).select(
        F.col("src_u").alias("src"), F.col("v").alias("dst"), F.col("v").alias("succ_src"), F.col("next_dst").alias("succ_dst")
    )
    roots = root_of.select(F.col("node").alias("succ_src"), "root")
    first_arc = arcs.where(F.col("pos") == 1).select(F.col("src").alias("succ_src"), F.col("dst").alias("first_dst"))
    succ = succ.join(roots, "succ_src").join(first_arc, "succ_src", "left")
    # The arc whose successor would be the root's first arc ends the tour.
    is_end = (F.col("succ_src") == F.col("root")) & (F.col("succ_dst") == F.col("first_dst"))
    lst = succ.select(
        "src",
        "dst",
        F.when(is_end, F.lit(None)).otherwise(F.struct(F.col("succ_src").alias("s"), F.col("succ_dst").alias("d"))).alias("nxt"),
        F.when(is_end, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("rank"),
    )
    lst = _cut(lst)
    for _ in range(max(1, math.ceil(math.log2(n_arcs))) + 1):
        other = lst.select(
            F.struct(F.col("src").alias("s"), F.col("dst").alias("d")).alias("nxt"),
            F.col("nxt").alias("nxt2"),
            F.col("rank").alias("rank2"),
        )
        lst = _cut(
            lst.join(other, "nxt", "left").select(
                "src",
                "dst",
                F.when(F.col("nxt").isNull(), F.lit(None)).otherwise(F.col("nxt2")).alias("nxt"),
                (F.col("rank") + F.coalesce(F.col("rank2"), F.lit(0))).alias("rank"),
            )
        )
    # Larger rank = earlier in the tour; the earlier arc of an edge points parent -> child.
    fwd = lst.alias("f").join(
        lst.alias("r"), (F.col("f.src") == F.col("r.dst")) & (F.col("f.dst") == F.col("r.src"))
    ).where(F.col("f.rank") > F.col("r.rank"))
    oriented = fwd.select(F.col("f.src").alias("parent"), F.col("f.dst").alias("child"))
    weights = arcs.select(F.col("src").alias("parent"), F.col("dst").alias("child"), "w")
    return oriented.join(weights, ["parent", "child"])
