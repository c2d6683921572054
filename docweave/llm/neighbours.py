"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is learned from a bounded sample; every vector is put in its leaf.
A query visits leaves best bin first: a priority queue holds the tree's
nodes by the distance of their centres.  How many leaves it visits is
widened on sample queries until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the tree is learned from, at most about.
SAMPLE_ROWS = 30_000
BRANCHES = 16
LEAF_ROWS = 64
RECALL = 0.98
_TRIALS = 300
#: Rows, and queries, that meet in one task at most, about.
_ROWS, _QUERIES = 100_000, 20_000


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T


class Tree:
    """Centres of a hierarchical k-means tree; ``leaf[n]`` numbers the leaves, -1 for inner nodes."""

    def __init__(self, rows: np.ndarray):
        random = np.random.default_rng(3)
        self.centres, self.children, self.leaf, self.leaves = [rows.mean(0)], [np.zeros(0, int)], [-1], 0
        waiting = [(0, rows)]
        while waiting:
            node, own = waiting.pop()
            parts = self._split(own, random) if len(own) > LEAF_ROWS else []
            if len(parts) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            self.children[node] = np.arange(len(self.centres), len(self.centres) + len(parts))
            for child, part in zip(self.children[node], parts):
                self.centres.append(part.mean(0))
                self.children.append(np.zeros(0, int))
                self.leaf.append(-1)
                waiting.append((int(child), part))
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(rows: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
        centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = _squares(rows, centres).argmin(1)
            centres = np.array([rows[nearest == c].mean(0) for c in np.unique(nearest)])
        nearest = _squares(rows, centres).argmin(1)
        return [rows[nearest == c] for c in np.unique(nearest)]

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, found by the nearest centre on each level."""
        found, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            children = self.children[node]
            if not len(children):
                found[own] = self.leaf[node]
            elif len(own):
                nearest = _squares(rows[own], self.centres[children]).argmin(1)
                waiting += [(int(c), own[nearest == i]) for i, c in enumerate(children)]
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not len(children):
                yield self.leaf[node]
                continue
            for away, child in zip(((self.centres[children] - query) ** 2).sum(1), children):
                heapq.heappush(queue, (float(away), int(child)))

    def calibrate(self, rows: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit so that sample queries find ``recall`` of their true ``k`` nearest sample rows."""
        leaf, needed = self.place(rows), []
        for query in np.linspace(0, len(rows) - 1, min(_TRIALS, len(rows))).astype(int):
            away = ((rows - rows[query]) ** 2).sum(1)
            away[query] = np.inf
            turn = np.empty(self.leaves, int)
            turn[list(self.visit(rows[query]))] = np.arange(1, self.leaves + 1)
            needed.append(turn[leaf[np.argsort(away)[:k]]])
        return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, visited: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 leaves: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query_id, ids, distances)`` of each query's ``k`` nearest rows, ties to the smaller id, without its own id.

    Only rows in leaves that the query has ``visited`` (one flag a leaf) count.
    """
    step = max(1, 4_000_000 // max(1, len(rows)))
    for first in range(0, len(queries), step):
        some = queries[first: first + step]
        rough = _squares(some, rows)
        slack = 1e-9 * ((some ** 2).sum(1) + (rows ** 2).sum(1).max())
        for i, query in enumerate(some):
            others = visited[first + i, leaves] & (ids != query_ids[first + i])
            line = np.where(others, rough[i], np.inf)
            limit = np.partition(line, k - 1)[k - 1] + slack[i] if len(line) > k else np.inf
            near = np.flatnonzero(others & (line <= limit))
            away = np.sqrt(((rows[near] - query) ** 2).sum(1))
            order = np.lexsort((ids[near], away))[:k]
            yield query_ids[first + i], ids[near][order], away[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` with finite components, not all zero, of the most common length."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def search(vectors: DataFrame, is_query: Column, folder: str, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row of ``vectors`` where ``is_query``.

    ``score`` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id.  Every row but those with the
    query's id can be found, a repeated one as often as it comes; a repeated
    query is answered once.  Null, zero and non-finite vectors take no part;
    without usable vectors there are no rows.  Neighbouring leaves are searched
    in one task, crowded ones in several.  The rows with their leaves are stored in ``folder``.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    total = usable.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE_ROWS / total)
    sample = np.array([r[0] for r in chosen.select("embedding").collect()] or [usable.first()["embedding"]], np.float64)
    tree = Tree(sample)
    visits = tree.calibrate(sample, k, recall) if len(sample) > k else tree.leaves

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.place(_matrix(batch.column("embedding"))) if batch.num_rows else []
            yield pa.record_batch([*batch.columns, pa.array(leaves, pa.int64())], names=[*batch.schema.names, "leaf"])

    kind = usable.schema["embedding"].dataType.simpleString()
    usable.mapInArrow(place, f"vec_id long, embedding {kind}, leaf long").write.parquet(f"{folder}/leaves")
    rows = spark.read.parquet(f"{folder}/leaves")
    sizes = dict(rows.groupBy("leaf").count().orderBy("leaf").collect())  # one row a leaf, which the sample bounds
    home, filled, block = {}, {}, 0
    for leaf, n in sizes.items():
        if filled.get(block, 0) + n > _ROWS:
            block += 1
        home[leaf], filled[block] = block, filled.get(block, 0) + n

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, blocks, leaves, copies = [], [], [], batch.column("copies").to_pylist()
            for i, query in enumerate(_matrix(batch.column("embedding")) if batch.num_rows else []):
                seen, chosen = 0, defaultdict(list)
                for turn, leaf in enumerate(tree.visit(query)):
                    if turn >= visits and seen >= k + copies[i]:
                        break
                    if leaf in sizes:
                        seen += sizes[leaf]
                        chosen[home[leaf]].append(leaf)
                at, blocks, leaves = at + [i] * len(chosen), blocks + list(chosen), leaves + list(chosen.values())
            asked = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("vec_id", "embedding")]
            yield pa.record_batch([*asked, pa.array(blocks, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
                                  names=["vec_id", "embedding", "block", "leaves"])

    # A repeated query is asked once; its own copies don't count as found.
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.count("*").alias("copies"))
    visits_made = queries.mapInArrow(visit, f"vec_id long, embedding {kind}, block long, leaves array<long>")
    asked = queries.count()
    parts = spark.createDataFrame([(block, -(-n // _ROWS), -(-asked // _QUERIES) or 1) for block, n in filled.items()],
                                  "block long, row_parts int, query_parts int")
    homes = spark.createDataFrame(list(home.items()), "leaf long, block long")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row to one of its side's parts, and to all parts of the other side."""
        return (df.join(F.broadcast(parts), "block")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        visited = np.zeros((len(asking), tree.leaves), bool)
        for own, leaves in zip(visited, asking["leaves"]):
            own[leaves] = True
        found = list(nearest_rows(np.stack(asking["embedding"]).astype(np.float64), asking["vec_id"].to_numpy(), visited,
                                  np.stack(there["embedding"]).astype(np.float64), there["vec_id"].to_numpy(),
                                  there["leaf"].to_numpy(), k))
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    keys = ["block", "row_parts", "query_parts"]
    near = (dealt(visits_made, "query_parts", "row_parts").groupBy(*keys)
            .cogroup(dealt(rows.join(F.broadcast(homes), "leaf"), "row_parts", "query_parts").groupBy(*keys))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
