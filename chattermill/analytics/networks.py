"""Reply, mention and hashtag graph analytics over the ``statuses`` table. Redelivered statuses are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.operators.graphs import (
    connected_components,
    build_cooccurrence_edges,
    page_rank,
    find_roots,
)
from chattermill.operators.lookups import build_lookup
from chattermill.storage.scratch import materialize


def build_reply_threads(statuses: DataFrame) -> DataFrame:
    """Return each status's thread root, depth, thread size and whether the thread is complete.

    A thread is not ``complete`` if its root replies to a missing status. Statuses whose
    reply chain contains a cycle have no root.
    """
    posts = materialize(
        statuses.select("status_id", "in_reply_to_status_id")
        .toDF("node", "target")
        .distinct()
    )
    parent_lookup = posts.selectExpr("node AS target", "true AS has_parent")
    replies = materialize(
        posts.filter(F.isnotnull("target")).join(parent_lookup, "target", "left")
    )
    paths = find_roots(replies.filter("has_parent")).toDF(
        "status_id", "root_id", "depth"
    )

    roots = posts.filter(F.isnull("target")).unionByName(
        replies.filter(F.isnull("has_parent")).drop("has_parent")
    )
    thread_members = roots.selectExpr(
        "node AS root_id", "target IS NULL AS complete"
    ).unionByName(paths.select("root_id").dropna(), allowMissingColumns=True)
    threads = materialize(
        thread_members.groupBy("root_id").agg(
            F.max("complete").alias("complete"), F.count("*").alias("thread_size")
        )
    )
    return (
        paths.join(threads.filter("thread_size > 1"), "root_id", "left")
        .fillna({"complete": False})
        .unionByName(
            threads.withColumns({"status_id": F.col("root_id"), "depth": F.lit(0)})
        )
        .select("status_id", "root_id", "depth", "complete", "thread_size")
    )


def compute_mention_pagerank(
    statuses: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute account PageRank on the mention graph, weighting edges by status count and excluding self-mentions."""
    mentioned_id = F.explode(F.array_distinct("entities.user_mentions.id"))
    edges = (
        statuses.select(
            "status_id", F.col("user_id").alias("source"), mentioned_id.alias("target")
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count_distinct("status_id").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF("user_id", "score", "mentions")


def cluster_hashtags(statuses: DataFrame) -> DataFrame:
    """Cluster hashtags into connected components, linking tags that co-occur in at least two statuses."""
    lowercase_tags = F.transform(
        F.array_compact("entities.hashtags"), lambda tag: F.lower(tag)
    )
    tag_sets = materialize(
        statuses.select(
            "status_id", F.sort_array(F.array_distinct(lowercase_tags)).alias("items")
        )
        .filter(F.size("items") > 0)
        .distinct()
        .groupBy("items")
        .agg(F.min("status_id").alias("basket"), F.count("*").alias("uses"))
    )
    # A tag set used more than once links all its tags, so star edges give the same components as all pairs.
    star_edges = tag_sets.filter("uses > 1").select(
        F.col("items")[0].alias("a"), F.explode("items").alias("b")
    )
    components = connected_components(
        star_edges.unionByName(build_cooccurrence_edges(tag_sets.filter("uses = 1")))
    )
    components = components.toDF("tag", "cluster_tag")
    tag_counts = (
        tag_sets.select(F.explode("items").alias("tag"), "uses")
        .groupBy("tag")
        .agg(F.sum("uses").alias("messages"))
    )
    return (
        tag_counts.join(components, "tag", "left")
        .withColumn("cluster_tag", F.coalesce("cluster_tag", "tag"))
        .join(
            build_lookup(components, ["cluster_tag"], count=F.count("*")),
            "cluster_tag",
            "left",
        )
        .select(
            "tag",
            "messages",
            "cluster_tag",
            (F.zeroifnull("count") + 1).alias("cluster_size"),
        )
    )
