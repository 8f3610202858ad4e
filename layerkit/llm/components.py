"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.storage import discard, stored

# A graph shrinks from round to round; fewer tasks then keep the rounds short.
EDGES_PER_TASK = 1 << 16


def _point_to_least(edges: DataFrame, towards_larger: bool, tasks: int) -> tuple[DataFrame, str]:
    """One star operation: connect neighbours of each node to the least node around it.

    The least neighbour is a partial aggregate, and it is stored before it is
    joined back, so that the edges of a hub can be split over many tasks.
    """
    least, least_path = stored(edges.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks), "least-neighbours")
    joined = edges.join(least, "a")
    if towards_larger:
        low = F.least("low", "a")
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), low.alias("b"))
    else:
        moved = joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
                              ).select("e.a", "e.b")
    stars = stored(moved.where("a != b").distinct().coalesce(tasks), "stars")
    discard(edges.sparkSession, least_path)
    return stars


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the least node it reaches.

    Returns (node, component) for nodes that have a link to another node. Self
    links and repeated links change nothing. Takes about log(n) rounds, each
    over a shrinking or equal number of edges; a round's tables are removed once
    the next one's are stored. It ends when every node points to one least node
    that itself points nowhere.
    """
    spark = edges.sparkSession
    edges, path = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                         "links")
    while True:
        count, most = edges.groupBy("a").agg(F.count("*").alias("n")).agg(F.sum("n"), F.max("n")).first()
        centres = edges.select(F.col("b").alias("a")).distinct()
        if not count or (most == 1 and centres.join(edges, "a", "left_semi").isEmpty()):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                centres.select(F.col("a").alias("node"), F.col("a").alias("component")))
        tasks = -(-count // EDGES_PER_TASK)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger, larger_path = _point_to_least(both, True, tasks)
        edges, next_path = _point_to_least(larger, False, tasks)
        discard(spark, path, larger_path)
        path = next_path
