"""Near-duplicate embeddings by searching pruned neighbour graphs.

Vectors are clustered around centroids fitted on a bounded sample, and each goes
to its nearest clusters, so that shards overlap. Each shard gets a flat graph: a
vector keeps a few neighbours in different directions (robust pruning). Every
vector is then searched from the shard's medoids: a greedy walk finds its
surroundings, and the search goes on from all vectors found within reach until no
new one turns up. All hits are verified in double precision, and the links found
in the shards are united.

Equal vectors are handled as one. A cluster that is too large for one task is cut
into blocks, and each pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.llm.graph import components
from bizprofile.session import stable
from bizprofile.sources.tables import read_table

BLOCK = 2048
OVERLAP = 3
SAMPLE = 20_000
MAX_CLUSTERS = 2_000
DEGREE = 24
CANDIDATES = 48
MEDOIDS = 32
BEAM = 16
SLACK = 0.04


def fit_centroids(sample: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Unit centroids of a spherical k-means on the sampled vectors."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(8):
        home = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign(centroids: np.ndarray) -> Callable:
    """One row per vector and each of its nearest clusters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            near = np.argsort(-(_unit(batch.column("embedding")) @ centroids.T), axis=1, kind="stable")[:, :OVERLAP]
            width = near.shape[1]
            rows = np.repeat(np.arange(batch.num_rows), width)
            spread = batch.take(pa.array(rows))
            homes = pa.array(np.sort(near, axis=1)[rows].tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*spread.columns, homes, pa.array(near.ravel().astype(np.int32))],
                                             names=[*batch.schema.names, "homes", "cluster"])
    return run


def build_graph(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Out-neighbours of each vector, chosen by robust pruning.

    Candidates are the nearest vectors and some random ones. The closest stays;
    those much closer to it than to the vector itself are dropped, and so on, so
    that the kept ones lead in different directions.
    """
    n = len(vectors)
    if n == 1:
        return np.zeros((1, 1), dtype=np.int64)
    closeness = vectors @ vectors.T
    np.fill_diagonal(closeness, -2)
    near = min(CANDIDATES, n - 1)
    found = np.argpartition(-closeness, near - 1, axis=1)[:, :near]
    found = np.concatenate([found, rng.integers(0, n, (n, CANDIDATES // 2))], axis=1)
    rows = np.arange(n)
    own = np.take_along_axis(closeness, found, axis=1)
    alive = own > -2
    graph = np.repeat(found[rows, np.where(alive, own, -3).argmax(axis=1)][:, None], DEGREE, axis=1)
    for k in range(DEGREE):
        best = np.where(alive, own, -3).argmax(axis=1)
        live = alive[rows, best]
        if not live.any():
            break
        chosen = found[rows, best]
        graph[live, k] = chosen[live]
        between = closeness[chosen[:, None], found]
        alive &= 1.44 * (1 - between) > (1 - own)
        alive[rows, best] = False
        alive &= found != chosen[:, None]
    return graph


def medoids(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The most central vector of each group around some random pivots."""
    pivots = rng.choice(len(vectors), min(MEDOIDS, len(vectors)), replace=False)
    group = (vectors @ vectors[pivots].T).argmax(axis=1)
    return np.unique([members[(vectors[members] @ vectors[members].mean(axis=0)).argmax()]
                      for members in (np.flatnonzero(group == g) for g in range(len(pivots))) if len(members)])


def range_search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, entries: np.ndarray,
                 least: float) -> np.ndarray:
    """Which vectors each query finds with a cosine of at least ``least`` (a boolean matrix)."""
    count, n = len(queries), len(vectors)
    seen = np.zeros((count, n), dtype=bool)
    close = np.zeros((count, n), dtype=bool)
    rows = np.arange(count)[:, None]

    # Greedy walk: expand the best open vector of each query's beam.
    beam = np.tile(entries, (count, 1))
    score = queries @ vectors[entries].T
    seen[:, entries] = True
    close[:, entries] = score >= least - SLACK
    closed = np.zeros_like(beam, dtype=bool)
    while True:
        open_score = np.where(closed, -3.0, score)
        best = open_score.argmax(axis=1)
        active = open_score[rows[:, 0], best] > -3
        if not active.any():
            break
        closed[rows[:, 0], best] = True
        near = graph[beam[rows[:, 0], best]]
        value = np.einsum("qd,qrd->qr", queries, vectors[near])
        fresh = ~seen[rows, near] & active[:, None] & _first_of_each(near)
        seen[rows, near] |= active[:, None]
        close[rows, near] |= active[:, None] & (value >= least - SLACK)
        beam = np.concatenate([beam, near], axis=1)
        score = np.concatenate([score, np.where(fresh, value, -3.0)], axis=1)
        closed = np.concatenate([closed, ~fresh], axis=1)
        keep = np.argpartition(-score, min(BEAM, score.shape[1] - 1), axis=1)[:, :BEAM]
        beam, score, closed = (np.take_along_axis(x, keep, axis=1) for x in (beam, score, closed))

    # Range expansion: go on from everything within reach.
    frontier = np.argwhere(close)
    while len(frontier):
        found = []
        for part in np.array_split(frontier, len(frontier) // 50_000 + 1):
            q, v = np.repeat(part[:, 0], graph.shape[1]), graph[part[:, 1]].ravel()
            fresh = ~seen[q, v]
            pairs = np.unique(q[fresh] * n + v[fresh])
            q, v = pairs // n, pairs % n
            seen[q, v] = True
            reach = np.einsum("pd,pd->p", queries[q], vectors[v]) >= least - SLACK
            close[q[reach], v[reach]] = True
            found.append(np.stack([q[reach], v[reach]], axis=1))
        frontier = np.concatenate(found)

    q, v = np.nonzero(close)
    for at in range(0, len(q), 200_000):
        part = slice(at, at + 200_000)
        close[q[part], v[part]] = np.einsum("pd,pd->p", queries[q[part]], vectors[v[part]]) >= least
    return close


def _first_of_each(near: np.ndarray) -> np.ndarray:
    """Marks the first occurrence of each value in each row."""
    order = np.argsort(near, axis=1, kind="stable")
    ordered = np.take_along_axis(near, order, axis=1)
    first = np.ones_like(near, dtype=bool)
    np.put_along_axis(first, order[:, 1:], ordered[:, 1:] != ordered[:, :-1], axis=1)
    return first


def _search_shard(least: float) -> Callable:
    """Links among two blocks of a cluster: per vector their number, and one edge per group of linked ones."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "node"])
        cluster, low, high = (int(group[c].iloc[0]) for c in ("cluster", "low", "high"))
        vectors = _unit(pa.array(group["embedding"]))
        homes = np.array(group["homes"].tolist())
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        asks, holds = np.flatnonzero(group["block"] == low), np.flatnonzero(group["block"] == high)
        links, root = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        if len(asks) and len(holds):
            rng = np.random.default_rng(cluster)
            target = vectors[holds]
            close = range_search(vectors[asks], target, build_graph(target, rng), medoids(target, rng), least)
            if low == high:
                close |= close.T
                np.fill_diagonal(close, False)
            q, v = (x[i] for x, i in zip((asks, holds), np.nonzero(close)))
            # Two vectors may share several clusters; their link counts in the first one.
            shared = (homes[q][:, :, None] == homes[v][:, None, :]).any(axis=2)
            own = np.where(shared, homes[q], np.iinfo(np.int32).max).min(axis=1) == cluster
            q, v = q[own], v[own]
            np.add.at(links, q, copies[v])
            if low != high:
                np.add.at(links, v, copies[q])
            while True:
                before = root.copy()
                np.minimum.at(root, q, root[v])
                np.minimum.at(root, v, root[q])
                root = root[root]
                if (root == before).all():
                    break
        return pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})
    return run


def near_duplicates(table: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of at least ``least``.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable) and kept (whether that is its
    own). Vectors that are null, zero, hold a null or non-finite component or
    have another length than most link with nothing. Equal vectors always link.
    Links between different vectors are found by approximate search: none below
    the threshold is reported, and ``recall`` measures how many are found.
    """
    usable = F.expr("""embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("embedding")))
    sizes = rows.where("node is not null").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.withColumn("node", F.when(F.size("embedding") == sizes["size"], F.col("node")))
    distinct = stable(rows.where("node is not null").groupBy("node")
                      .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies")))
    total = distinct.count()
    sample = distinct.select("embedding").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow().column(0)
    clusters = min(max(1, math.ceil(total * OVERLAP / BLOCK)), MAX_CLUSTERS)
    centroids = fit_centroids(_unit(sample), clusters)

    placed = distinct.mapInArrow(_assign(centroids), "node long, embedding array<double>, copies long, homes array<int>, cluster int")
    placed = stable(placed)
    blocks = placed.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    shards = (placed.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))
    found = stable(shards.groupBy("cluster", "low", "high").applyInPandas(_search_shard(least), "node long, links long, root long"))

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    copies = distinct.select("node", "copies").join(counts, "node").join(roots, "node", "left").select(
        "node", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    labelled = rows.select("vec_id", "node").join(copies, "node", "left")
    lowest = labelled.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    result = labelled.join(lowest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))


def recall(table: DataFrame, result: DataFrame, least: float = 0.9, every: int = 50) -> float:
    """Share of all true links of the vectors whose vec_id is divisible by ``every`` that ``result`` has.

    Those vectors are compared with all rows by brute force, a block at a time.
    ``vec_id`` must be unique. 1.0 if they have no links.
    """
    asked = stable(table.where(F.col("vec_id") % every == 0).select("vec_id", "embedding"))
    blocks = max(1, math.ceil(asked.count() / BLOCK))
    true = found = 0
    for k in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toPandas()
        ids, queries = part["vec_id"].to_numpy(), _unit(pa.array(part["embedding"]))

        def count(batches: Iterator[pa.RecordBatch], ids=ids, queries=queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                close = queries @ _unit(batch.column("embedding")).T >= least
                close &= ids[:, None] != batch.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close.sum(axis=1))], names=["vec_id", "n"])

        truth = table.select("vec_id", "embedding").mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
        row = truth.join(result.select("vec_id", "n_links"), "vec_id").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
        true, found = true + (row[0] or 0), found + (row[1] or 0)
    return found / true if true else 1.0
