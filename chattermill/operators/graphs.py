"""Graph algorithms implemented as iterative joins.

Iterations are checkpointed to shared storage, which truncates lineage and limits recomputation after
executor loss to one step. High-degree nodes are only ever aggregated, which uses map-side combining,
or joined to a single row, which adaptive query execution (AQE) splits as a skew join.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermill.operators.lookups import build_lookup
from chattermill.storage.scratch import Workspace, materialize, workspace

_JUMPS_PER_CHECKPOINT = 3
_ITERATIONS_PER_CHECKPOINT = 4


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def find_roots(pointers: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping from ``node`` to ``target``.

    Each node must have at most one pointer. Returns ``node``, its root ``target`` and the number
    of ``steps``; the last two are null if the path reaches a cycle. Each iteration multiplies the
    distance covered and rewrites only unresolved paths, so the iteration count is logarithmic in the depth.
    """
    with workspace(pointers.sparkSession) as scratch:
        return materialize(_find_roots(scratch, pointers))


def _find_roots(scratch: Workspace, pointers: DataFrame) -> DataFrame:
    unresolved = scratch.store(
        pointers.select(
            "node",
            "target",
            F.lit(1).cast("bigint").alias("steps"),
            F.lit(False).alias("ended"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = _union([unresolved, *resolved]).toDF(
            "target", "next_target", "next_steps", "next_ended"
        )
        paths = unresolved
        for _ in range(_JUMPS_PER_CHECKPOINT):
            paths = paths.join(next_hops, "target", "left").select(
                "node",
                F.coalesce("next_target", "target").alias("target"),
                (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        paths, metrics = scratch.store_measured(
            paths, ended=F.count_if("ended"), size=F.count("*")
        )
        resolved.append(paths.filter("ended"))
        # Each iteration resolves at least the shortest remaining path, unless only cycles remain.
        if metrics["ended"] in (0, metrics["size"]):
            cyclic_nodes = paths.filter("not ended").select("node")
            return (
                _union(resolved)
                .drop("ended")
                .unionByName(cyclic_nodes, allowMissingColumns=True)
            )
        unresolved = paths.filter("not ended")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node reachable over undirected edges ``a``, ``b``.

    The minimum node of each component is omitted. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    with workspace(input_edges.sparkSession) as scratch:
        edges = scratch.store(oriented_edges.filter("node != other").distinct())
        while not _is_star_forest(edges):
            edges = scratch.store(_small_star(_large_star(edges)))
        return materialize(edges.withColumnRenamed("other", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node and degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = build_lookup(
        edges, ["node"], least=F.min("other")
    ).withColumnRenamed("node", "other")
    return (
        edges.join(min_neighbours, "other", "left")
        .select("node", F.coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = build_lookup(edges, ["node"], least=F.min("other"))
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def build_cooccurrence_edges(baskets: DataFrame) -> DataFrame:
    """Build edges ``a``, ``b`` that connect items co-occurring in at least two baskets.

    ``baskets`` has a unique ``basket`` key and an array of distinct ``items``. The edges yield the same
    connected components as the full set of such pairs. A linear pass finds partial components first. Only
    baskets that still span several are then searched, using integer IDs, and only for cross-component pairs.
    """
    exploded = baskets.filter("size(items) > 1").selectExpr(
        "basket", "size(items) AS size", "explode(items) AS name"
    )
    with workspace(baskets.sparkSession) as scratch:
        frequencies = (
            exploded.groupBy("name")
            .agg(F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        items = scratch.store(
            frequencies.withColumn("item", F.monotonically_increasing_id())
        )
        # Spark estimates the size of exploded rows from their source table and might broadcast them without a hint.
        basket_items = scratch.store(
            exploded.join(items.hint("shuffle_hash"), "name").drop("name")
        )
        components = connected_components(_find_anchor_edges(basket_items)).toDF(
            "item", "component"
        )

        labelled = basket_items.join(components, "item", "left").withColumn(
            "component", F.coalesce("component", "item")
        )
        split_flags = labelled.groupBy("basket").agg(
            (F.min("component") < F.max("component")).alias("is_split")
        )
        unresolved = scratch.store(
            labelled.join(split_flags.filter("is_split"), "basket", "left_semi")
        )
        edges = components.toDF("a", "b").unionByName(
            _find_four_cycle_edges(unresolved)
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(items.selectExpr(f"item AS {endpoint}", "name"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("name", endpoint)
            )
        return materialize(edges.select("a", "b"))


def _find_anchor_edges(basket_items: DataFrame) -> DataFrame:
    """Find co-occurrence edges by pairing each item only with the most frequent item in its basket."""
    anchors = basket_items.groupBy("basket").agg(
        F.max(F.struct("frequency", "item"))["item"].alias("a")
    )
    pairs = (
        basket_items.join(anchors, "basket")
        .groupBy("a", F.col("item").alias("b"))
        .count()
    )
    return pairs.filter("count > 1 AND a != b").drop("count")


def _find_four_cycle_edges(basket_items: DataFrame) -> DataFrame:
    """Find all cross-component edges from the 4-cycles formed by two baskets sharing two items.

    Each cycle is searched only from its highest-degree vertex (Chiba and Nishizeki,
    "Arboricity and Subgraph Listing Algorithms", 1985). This bounds the join fan-out of each row
    by the smaller of the basket size and the item frequency, avoiding quadratic blowup for both
    huge baskets of rare items and items that appear in most baskets.
    """
    corner = basket_items.alias("corner")
    opposite = basket_items.alias("opposite")

    edges_from_items = (
        corner.filter("frequency >= size")
        .join(opposite, "basket")
        .filter("opposite.component != corner.component")
        .filter(
            "opposite.frequency - int(opposite.item < corner.item) < corner.frequency"
        )
        .groupBy(F.col("corner.item").alias("a"), F.col("opposite.item").alias("b"))
        .count()
        .filter("count > 1")
    )
    min_shared_item = F.min("item").over(
        Window.partitionBy("corner.basket", "opposite.basket")
    )
    edges_from_baskets = (
        corner.filter("size > frequency")
        .join(opposite, "item")
        .filter("(opposite.size, opposite.basket) < (corner.size, corner.basket)")
        .select(F.col("item").alias("a"), min_shared_item.alias("b"))
        .filter("a != b")
    )
    return edges_from_items.drop("count").unionByName(edges_from_baskets)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over unique ``source``, ``target``, ``weight`` edges, from uniform initial scores.

    Returns ``node``, ``score`` and ``weight_in``. Dangling nodes (no outgoing edges) distribute their
    score uniformly across all nodes.

    Each iteration adds the same teleport mass to every node and propagates the rest along the edges.
    A final score is therefore a weighted sum of one unit of mass per node after 0, 1, 2, ...
    propagation steps. These steps can be chained without a global aggregation in between; the weights
    are derived from their totals at the end.
    """
    with workspace(edges.sparkSession) as scratch:
        return materialize(
            _page_rank(scratch, scratch.store(edges), iterations, damping)
        )


def _page_rank(
    scratch: Workspace, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    endpoints = F.array(
        F.struct(
            F.col("source").alias("node"),
            F.col("weight").alias("out"),
            F.lit(0).alias("in"),
        ),
        F.struct(
            F.col("target").alias("node"),
            F.lit(0).alias("out"),
            F.col("weight").alias("in"),
        ),
    )
    nodes, metrics = scratch.store_measured(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in")),
        size=F.count("*"),
    )
    transitions = scratch.store(
        edges.join(nodes, F.col("source") == F.col("node")).select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
    )

    mass_dfs = [nodes.select("node", F.lit(0).alias("age"), F.lit(1.0).alias("mass"))]
    totals = [float(max(metrics["size"], 1))]
    for completed in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
        ages = range(
            completed + 1, min(completed + _ITERATIONS_PER_CHECKPOINT, iterations) + 1
        )
        step_dfs = [mass_dfs[-1].filter(F.col("age") == completed)]
        for _ in ages:
            step_dfs.append(_propagate_mass(step_dfs[-1], transitions))
        checkpoint_df, metrics = scratch.store_measured(
            _union(step_dfs[1:]),
            **{
                f"age_{age}": F.sum(F.when(F.col("age") == age, F.col("mass")))
                for age in ages
            },
        )
        mass_dfs.append(checkpoint_df)
        totals += [metrics[f"age_{age}"] or 0.0 for age in ages]

    weight = F.get(F.lit(_teleport_mass_by_age(totals)), F.col("age"))
    scores = (
        _union(mass_dfs)
        .groupBy("node")
        .agg(F.sum(F.col("mass") * weight).alias("score"))
    )
    return scores.join(nodes.select("node", "weight_in"), "node")


def _propagate_mass(masses: DataFrame, transitions: DataFrame) -> DataFrame:
    # Use a shuffle hash join built on the masses to avoid sorting the much larger edge table.
    joined = transitions.join(masses.hint("shuffle_hash"), "node")
    contributions = joined.selectExpr(
        "target AS node", "age + 1 AS age", "mass * share AS mass"
    )
    return contributions.groupBy("node", "age").agg(F.sum("mass").alias("mass"))


def _teleport_mass_by_age(totals: list[float]) -> list[float]:
    """Return each iteration's per-node teleport mass, latest first, chosen so that the scores sum to 1."""
    teleport_masses: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            mass * total for mass, total in zip(teleport_masses, totals[1:])
        )
        teleport_masses.insert(0, (1 - propagated_mass) / totals[0])
    return teleport_masses
