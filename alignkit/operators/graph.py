"""Graph operators on edge tables: connected components and parent chains.

Both iterate joins and aggregations until nothing changes. Each round's state
is checkpointed to the session's checkpoint folder so that lineage stays short
and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Large-star and small-star steps alternate: the first links each vertex's
    larger neighbours to its smallest neighbour, the second links its smaller
    neighbours and itself there. The number of edges never grows, long chains
    shrink by a factor each round, and the steps end when the edges are stars,
    which is when a round changes nothing. Neighbour lists are never collected:
    a hub costs one partial aggregation and a join that may be split.
    Returns ``id, component``.
    """
    checkpoint_root(vertices.sparkSession)
    links = (
        edges.select(F.col("src").cast("long").alias("a"), F.col("dst").cast("long").alias("b"))
        .where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(20,0)"))
        ).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint(eager=True)
    roots = links.select(F.col("u").alias("id"), F.col("v").alias("root"))
    ids = vertices.select(F.col("id").cast("long").alias("id")).distinct()
    return ids.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to the smallest of itself and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(low, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Follow parent links to the root by pointer doubling.

    ``nodes`` holds ``id_col``, ``parent_col`` and a ``label`` string column.
    Returns ``id_col, root, depth, path`` where ``path`` joins labels from the
    root to the node with ``>``. A parent missing from ``nodes`` ends the chain
    at the last existing node. Nodes on or behind a cycle get nulls.
    """
    checkpoint_root(nodes.sparkSession)
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.col("label"))
    known = base.select(F.col("id").alias("parent"), F.lit(True).alias("_exists"))
    base = base.join(known, "parent", "left").select(
        "id", F.when(F.col("_exists"), F.col("parent")).alias("parent"), "label"
    )
    # State: for node id, the chain segment [head .. id]; ``up`` is head's parent.
    state = base.select(
        "id", F.col("id").alias("head"), F.col("parent").alias("up"), F.lit(0).alias("depth"),
        F.col("label").alias("path"),
    ).checkpoint(eager=True)
    total = state.count()
    rounds = 0
    while state.where(F.col("up").isNotNull()).limit(1).count() > 0:
        rounds += 1
        if (1 << (rounds - 1)) > total:
            break
        top = state.select(
            F.col("id").alias("up"), F.col("head").alias("t_head"), F.col("up").alias("t_up"),
            F.col("depth").alias("t_depth"), F.col("path").alias("t_path"),
        )
        state = (
            state.join(top, "up", "left")
            .select(
                "id",
                F.when(F.col("up").isNull(), F.col("head")).otherwise(F.col("t_head")).alias("head"),
                F.when(F.col("up").isNull(), F.lit(None).cast("long")).otherwise(F.col("t_up")).alias("up"),
                F.when(F.col("up").isNull(), F.col("depth"))
                .otherwise(F.col("depth") + F.col("t_depth") + 1)
                .alias("depth"),
                F.when(F.col("up").isNull(), F.col("path"))
                .otherwise(F.concat_ws(">", F.col("t_path"), F.col("path")))
                .alias("path"),
            )
            .checkpoint(eager=True)
        )
    cyclic = F.col("up").isNotNull() | (F.col("depth") >= F.lit(total))
    return state.select(
        F.col("id").alias(id_col),
        F.when(cyclic, F.lit(None).cast("long")).otherwise(F.col("head")).alias("root"),
        F.when(cyclic, F.lit(None).cast("int")).otherwise(F.col("depth").cast("int")).alias("depth"),
        F.when(cyclic, F.lit(None).cast("string")).otherwise(F.col("path")).alias("path"),
    )
