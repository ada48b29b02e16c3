"""Connected components of an edge table, as a distributed union-find, and of
rows that are only worth comparing within candidate groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialise


def _stars(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """One hooking step: a node's neighbours are linked to the smallest of them.

    With ``keep_larger`` only neighbours above the node move, else only those
    below it and the node itself.  Alternating the two keeps the components and
    shortens every path to one hop.
    """
    if keep_larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if keep_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected edge table ``(a, b)``.

    Returns ``node`` and ``component``, the smallest node reachable from it, for
    every node that is not itself the smallest of its component.  Null ends and
    loops are ignored; repeated edges count once; no edges give no rows.  Each
    round is written to the shared working folder, so a lost executor costs one
    round at most.  Rounds grow with the logarithm of the longest path.
    """
    edges = edges.select("a", "b").where("a <> b")
    edges = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _all_stars(edges):
        edges = materialise(_stars(_stars(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _open_groups(members: DataFrame, labels: DataFrame) -> tuple[DataFrame, int, int]:
    """Members of groups that still hold several components, with the numbers
    of these rows and of the pairs between components that they stand for."""
    rows = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    keys = parts.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"), F.count("*").alias("parts")
    )
    rows = materialise(rows.join(keys.where("parts > 1").drop("parts"), "key"), "open_groups")
    total, pairs = rows.agg(F.count("*"), F.sum((F.col("n") - F.col("same") / F.col("n")) / 2)).first()
    return rows, total, int(pairs or 0)


def link_groups(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    pairs_between: Callable[[DataFrame, int, int | None], DataFrame],
) -> DataFrame:
    """Components of ids that link when ``verify`` keeps their pair.

    ``members`` (``key``, ``id``) says which ids share a candidate group.
    ``verify`` takes pairs ``(a, b)`` and returns those that link.  While groups
    hold many pairs between components, every member is first compared with one
    pivot, which joins a group of near copies without forming its pairs.

    ``pairs_between`` then lists candidate pairs between components from rows
    ``(key, id, component, n)``, ``n`` being the group's size, their number, and a
    seed.  Given one, it may hold pairs back where a few would do to join many
    components, and says so in ``held``; this goes on while most pairs do link.
    Without a seed it lists all.  Returns labels as :func:`connected_components` does.
    """
    links, seed, before = None, 0, None
    last, sparing = False, True
    labels = members.sparkSession.createDataFrame([], "node long, component long")
    while True:
        rows, total, pairs = _open_groups(members, labels)
        if not total:
            return labels
        # pivots help no further once they leave most rows apart
        last = last or pairs <= 8 * total or (before is not None and 2 * total > before)
        before = total
        if last:
            candidates = materialise(pairs_between(rows, total, seed if sparing else None), "candidates")
        else:
            pivots = rows.groupBy("key").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(seed))).alias("pivot"))
            apart = rows.join(pivots, "key").where("component <> pivot.component")
            nearest = F.min_by("pivot.id", F.xxhash64("pivot.id", F.lit(seed)))
            candidates = apart.groupBy(F.col("id").alias("a")).agg(nearest.alias("b"))
        new = materialise(verify(candidates.select("a", "b")), "links")
        links = new if links is None else links.unionByName(new)
        labels = connected_components(links)
        if last:
            if candidates.where("held").isEmpty():
                return labels
            sparing = 4 * new.count() >= candidates.count()
        seed += 1
