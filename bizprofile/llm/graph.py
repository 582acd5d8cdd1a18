"""Connected components of a link table, and staging of intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizprofile.session import new_work_dir, stable

BROADCAST_ROWS = 500_000


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Later steps read the stored rows, so a lost executor costs only the tasks
    it was running.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """A table of a few narrow columns, computed once, marked for broadcast if it has
    at most 500,000 rows. A larger one is left to be shuffled."""
    keys = stable(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that occurs in ``links`` with the smallest node it reaches.

    Returns (node, root). Alternates two steps until nothing changes: every
    node hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. Paths shorten by half a round, so long chains need few rounds.
    A node's neighbours are never gathered: minima are pre-aggregated, and the
    joins may be split where one node has very many links.
    """
    edges = stable(links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
                   .where("u < v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("m"))
        low = low.select("node", F.least("node", "m").alias("m"))
        # Larger neighbours of a node move to its smallest one.
        large = (edges.join(low, edges.u == low.node)
                 .select("v", F.col("m").alias("u")).distinct())
        least = large.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("m"))
        # The smaller neighbours of a node, and the node itself, do so too.
        small = (large.join(least, large.v == least.node)
                 .select(F.explode(F.array(
                     F.struct(F.col("v"), F.col("m").alias("u")),
                     F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
                 .select("e.v", "e.u").where("u < v").distinct())
        edges = stable(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
    return roots.unionByName(edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
