"""Approximate nearest neighbours through a forest of random-projection trees.

Each tree halves the vectors again and again across a random direction (that
between two of them), so near vectors mostly end in the same leaf.  A query
descends all trees at once: one priority queue holds the branches not taken,
ordered by how far they lie behind their dividing planes, and the leaves that
come out of it first are searched exactly.

The planes are fitted on a bounded sample.  The same sample tells how many
leaves a query has to open: as many as it takes for its own vectors to find
``recall`` of their true neighbours.  Neighbours in the whole table are nearer
than in the sample, so they are missed less often.  Every vector is indexed:
once in each tree, where vectors and queries of a leaf meet in groups of bounded
size, however many equal vectors a leaf holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that meet the queries of a leaf in one group, about.
BLOCK = 8192


@dataclass
class Forest:
    """Perfect binary trees: node n has the children 2n+1 and 2n+2."""

    planes: np.ndarray  # tree, node, component
    offsets: np.ndarray  # tree, node
    leaves: int = 0  # leaves a query opens

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        inner, rows = self.offsets.shape[1], np.arange(len(vectors))
        out = np.empty((len(vectors), len(self.planes)), np.int64)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets)):
            # Few nodes: all products at once are faster than one row of planes per vector.
            products, node = vectors @ planes.T, np.zeros(len(vectors), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (products[rows, node] > offsets[node])
            out[:, tree] = node - inner
        return out

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """(tree, leaf) of all trees, nearest first."""
        inner, margins = self.offsets.shape[1], self.planes @ vector - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (max(distance, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            yield tree, node - inner


def fit(sample: np.ndarray, trees: int, depth: int, neighbours: int, recall: float, seed: int = 42) -> Forest:
    """A forest over distinct sample vectors, and how many leaves its queries open."""
    rng, inner = np.random.default_rng(seed), (1 << depth) - 1
    forest = Forest(np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner)))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            inside = members.pop(node)
            if len(inside) > 1:
                a, b = sample[rng.choice(inside, 2, replace=False)]
                plane = (a - b) / np.linalg.norm(a - b)
            else:
                plane = rng.standard_normal(sample.shape[1]) / np.sqrt(sample.shape[1])
            across = sample[inside] @ plane
            offset = np.median(across) if len(inside) else 0.0
            forest.planes[tree, node], forest.offsets[tree, node] = plane, offset
            members[2 * node + 1], members[2 * node + 2] = inside[across <= offset], inside[across > offset]
    forest.leaves = _leaves_needed(forest, sample, neighbours, recall, rng)
    return forest


def _leaves_needed(forest: Forest, sample: np.ndarray, neighbours: int, recall: float, rng, asked: int = 200) -> int:
    """The number of leaves that find ``recall`` of the true neighbours of some sample vectors within the sample."""
    neighbours = min(neighbours, len(sample) - 1)
    every = len(forest.planes) * (forest.offsets.shape[1] + 1)
    if neighbours < 1:
        return every
    places, squares = forest.places(sample), (sample**2).sum(1)
    opened = []
    for query in rng.choice(len(sample), min(asked, len(sample)), replace=False):
        distance = squares - 2 * (sample @ sample[query])
        distance[query] = np.inf
        true = np.argpartition(distance, neighbours - 1)[:neighbours]
        turn = np.empty((len(forest.planes), forest.offsets.shape[1] + 1), np.int64)
        for number, leaf in enumerate(forest.nearest_leaves(sample[query]), 1):
            turn[leaf] = number
        opened += turn[np.arange(len(forest.planes)), places[true]].min(1).tolist()
    return int(np.quantile(opened, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1)


def _closest(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k vectors nearest to each query: found by matrix product, measured again one by one."""
    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    lengths = (vectors**2).sum(1)
    out = []
    for part in range(0, len(queries), 256):
        some, names = queries[part : part + 256], asked[part : part + 256]
        rough = lengths + (some**2).sum(1)[:, None] - 2 * some @ vectors.T
        rough[names[:, None] == ids] = np.inf
        last = min(k, len(ids)) - 1
        limit = np.partition(rough, last, axis=1)[:, last, None]
        # The slack covers rounding in the product, so no vector that belongs to the k nearest is left out.
        slack = 1e-12 * ((some**2).sum(1)[:, None] + lengths.max())
        row, column = np.nonzero((rough <= limit + slack) & np.isfinite(rough))
        score = np.sqrt(((some[row] - vectors[column]) ** 2).sum(1))
        order = np.lexsort((ids[column], score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append(pd.DataFrame({"query_id": names[row[first]], "vec_id": ids[column[first]], "score": score[first]}))
    return pd.concat(out)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, trees: int = 3, leaf_size: int = 2048, recall: float = 0.97,
    sample_size: int = 8192,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for every query.

    ``vectors`` has a numeric ``vec_id`` and an array ``embedding``; ``is_query``
    picks the rows to ask for.  ``score`` is the Euclidean distance in double
    precision, ties go to the smaller vec_id, and a row is never its own
    neighbour.  Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do rows without an id or of another length than most.  Of rows with one
    vec_id, the nearest counts.  A query finds fewer than ``k`` rows only where there
    are no more.

    The forest is fitted on the ``sample_size`` vectors with the smallest
    hashed ids.  Trees are deep enough for leaves of about ``leaf_size`` rows,
    as long as ``sample_size`` gives each leaf eight vectors.
    """
    spark = vectors.sparkSession
    kind = "f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "f8"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    schema = "query_id long, rank int, vec_id long, score double"
    total = rows.count()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toPandas()["embedding"]
    if not len(drawn):
        return spark.createDataFrame([], schema)
    size = int(drawn.map(len).mode()[0])
    sample = np.unique(np.stack([v for v in drawn if len(v) == size]).astype(np.float64), axis=0)
    most = max(1, int(np.log2(max(len(sample), 16) / 8)))
    depth = int(np.clip(np.ceil(np.log2(max(total / leaf_size, 1))), min(4, most), most))
    forest = fit(sample, trees, depth, k, recall)
    shared = spark.sparkContext.broadcast(forest)

    # A leaf that holds many vectors, such as copies of one, is shared out among several groups.
    crowd = np.zeros((trees, 1 << depth))
    for tree, leaves in enumerate(forest.places(np.stack([v for v in drawn if len(v) == size]).astype(np.float64)).T):
        np.add.at(crowd[tree], leaves, total / len(drawn))
    shares = np.ceil(np.maximum(crowd, 1) / BLOCK).astype(np.int64)
    shared = spark.sparkContext.broadcast((forest, crowd, shares))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every vector in its leaf of each tree, and every query in all leaves it opens."""
        forest, crowd, shares = shared.value
        for batch in batches:
            batch = batch[batch["embedding"].map(len) == size]
            if not len(batch):
                continue
            values = np.stack(batch["embedding"]).astype(kind)
            data = pd.Series([v.tobytes() for v in values], dtype=object)
            ids, leaves = batch["vec_id"].to_numpy(), forest.places(values.astype(np.float64))
            for tree in range(trees):
                share = ids % shares[tree, leaves[:, tree]]
                yield pd.DataFrame({"tree": tree, "leaf": leaves[:, tree], "share": share, "asks": False, "vec_id": ids, "data": data})
            places = []
            for row in np.flatnonzero(batch["asks"]):
                met = np.zeros(trees)
                for number, (tree, leaf) in enumerate(forest.nearest_leaves(values[row].astype(np.float64))):
                    if number >= forest.leaves and met.max() > k:
                        break
                    met[tree] += crowd[tree, leaf]
                    places += [(tree, leaf, share, row) for share in range(shares[tree, leaf])]
            if places:
                tree, leaf, share, row = np.array(places).T
                yield pd.DataFrame({"tree": tree, "leaf": leaf, "share": share, "asks": True, "vec_id": ids[row], "data": data[row].array})

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come group by group, vectors first: they are kept while the queries pass by."""
        group, ids, values = None, [], []
        for batch in batches:
            for key, part in batch.groupby(["tree", "leaf", "share"]):
                if key != group:
                    group, ids, values = key, [], []
                for asks, rows in part.groupby("asks"):
                    if not asks:
                        ids.append(rows["vec_id"].to_numpy())
                        values.append(_matrix(rows["data"], kind))
                    elif ids:
                        ids, values = [np.concatenate(ids)], [np.concatenate(values)]
                        yield _closest(ids[0], values[0], rows["vec_id"].to_numpy(), _matrix(rows["data"], kind), k)

    group = ["tree", "leaf", "share"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = rows.mapInPandas(placed, "tree int, leaf long, share long, asks boolean, vec_id long, data binary")
    near = met.repartition(parts, *group).sortWithinPartitions(*group, "asks").mapInPandas(
        searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = near.repartition(parts, "query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
