"""Approximate nearest neighbours by largest inner product, with one graph per shard.

Vectors are dealt by length to shards of bounded size. In each shard several random groupings of vectors
that lie near each other propose neighbours, and pruning with a relaxed distance keeps the few that point in
different directions. Long vectors are the best answers but near to few others: further edges lead from each
vector to those of largest inner product in its groups and among the longest, and every vector is led to from
some near it. Queries that point in like directions walk each shard's graph together, each measured against all
that any of them meets, with a beam that grows until its answers stand still; the shards' best are merged. An
added coordinate makes the largest inner product the smallest distance; it is as large as the
longest vector of the shard, which would drown the others if it were much longer. Equal vectors are
indexed once, with the smallest ids that carry them, so a vector that a third of all rows
repeat neither crowds the graph nor hides ties.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.llm.text import arrow_schema, documents, written

SHARDS = 8  # at least; more once a shard would exceed SHARD_ROWS
SHARD_ROWS = 200_000
BAND = 4  # vectors of one shard have largest numbers less than 2**BAND times apart
QUERY_ROWS = 50_000  # queries that one task answers at a time
DEGREE = 24
GROUP = 256  # at most so many vectors near each other are compared, or walk the graph, together
GROUPINGS = 8  # random groupings that propose edges
GROUP_EDGES = 6  # to the nearest vectors of each grouping
PRODUCTS = 3  # edges for each grouping to the largest inner products
QUERY_BEAM = 80  # to begin with; doubled until the answers stand still
AT_ONCE = 8192  # vectors that a group of queries is compared with at a time
RELAX = 1.2
ENTRIES = 64  # drawn at random, and as many of the longest vectors
UNSETTLED = 0.1  # share of the answers that may still change with the last, widest beam
INCOMING = 4  # edges that should lead to every vector
LINKS = 8  # edges that a vector may gain for that
STEP = 256


def alike(points: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
    """The rows of ``points`` in groups of at most GROUP that lie near each other, halved at random."""
    waiting, groups = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= GROUP:
            groups.append(rows)
            continue
        one, other = points[rows[draw.choice(len(rows), 2, replace=False)]]
        rows = rows[np.argpartition(points[rows] @ (one - other), len(rows) // 2)]
        waiting += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return groups


def smallest(far: np.ndarray, n: int) -> np.ndarray:
    """Columns of each row's ``n`` smallest numbers, in rising order."""
    if n < far.shape[1]:
        columns = np.argpartition(far, n - 1, axis=1)[:, :n]
        return np.take_along_axis(columns, np.argsort(np.take_along_axis(far, columns, 1), axis=1), 1)
    return np.argsort(far, axis=1)


class Walk:
    """Queries that walk a graph together: each is measured against all that any of them meets."""

    def __init__(self, graph: Graph, query: np.ndarray):
        self.graph, self.query = graph, query
        self.seen = np.zeros(len(graph.points), bool)
        self.seen[graph.entries] = True
        self.open = self.seen.copy()
        self.width, self.ids, self.far = 0, None, None

    def nearest(self, beam: int) -> np.ndarray:
        """The ids on each query's beam, nearest first, once all of them have been expanded; else -1."""
        if beam > self.width:  # room for the next, wider beam as well
            self.width = 2 * beam
            self.ids = np.full((len(self.query), self.width), -1)
            self.far = np.full(self.ids.shape, np.inf)
            self.compare(np.nonzero(self.seen)[0])
        while True:
            turn = np.zeros(len(self.seen) + 1, bool)  # a missing id marks the place after the last
            turn[self.ids[:, :beam]] = True
            turn = turn[:-1] & self.open
            if not turn.any():
                return self.ids[:, :beam]
            self.open[turn] = False
            new = np.zeros(len(self.seen) + 1, bool)
            new[self.graph.edges[turn]] = True
            new = np.nonzero(new[:-1] & ~self.seen)[0]
            self.seen[new] = self.open[new] = True
            self.compare(new)

    def compare(self, new: np.ndarray) -> None:
        """Put those of the ``new`` ids that are near enough in each query's list."""
        for start in range(0, len(new), AT_ONCE):
            part = new[start:start + AT_ONCE]
            met = self.graph.distance(self.query, part)
            row, column = np.nonzero(met < self.far[:, -1:])
            count = np.bincount(row, minlength=len(met))
            place = self.width + np.arange(len(row)) - np.repeat(count.cumsum() - count, count)
            ids = np.full((len(met), self.width + count.max()), -1)
            far = np.full(ids.shape, np.inf)
            ids[:, :self.width], far[:, :self.width] = self.ids, self.far
            ids[row, place], far[row, place] = part[column], met[row, column]
            best = smallest(far, self.width)
            self.ids, self.far = np.take_along_axis(ids, best, 1), np.take_along_axis(far, best, 1)

    def keep(self, rows: np.ndarray) -> None:
        """Go on with some of the queries only."""
        self.query, self.ids, self.far = self.query[rows], self.ids[rows], self.far[rows]


class Graph:
    """A pruned neighbour graph over the rows of ``points``; missing neighbours are -1."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = points
        self.square = np.einsum("nd,nd->n", points, points)
        draw = np.random.default_rng(len(points))
        longest = np.argsort(points[:, -1], kind="stable")[:ENTRIES]
        self.entries = np.union1d(draw.permutation(len(points))[:ENTRIES], longest)
        self.edges = edges
        if edges is None:
            self.build(draw)

    def distance(self, query: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distance, less the query's own square, of every query to every id."""
        far = (-2 * query) @ self.points[ids].T
        far += self.square[ids]
        return far

    def settled(self, query: np.ndarray, k: int) -> np.ndarray:
        """The ids of each query's ``k`` nearest, searched with wider beams until they stand still."""
        found = np.full((len(query), k), -1)
        for busy in alike(query, np.random.default_rng(len(query))):
            walk, beam = Walk(self, query[busy]), max(QUERY_BEAM, 2 * k)
            found[busy] = walk.nearest(beam)[:, :k]
            while len(busy) and not walk.seen.all():
                beam *= 2
                near = walk.nearest(beam)[:, :k]
                new = (near[:, :, None] != found[busy][:, None, :]).all(axis=2).sum(axis=1)
                found[busy] = near
                walk.keep(new > k * UNSETTLED)
                busy = busy[new > k * UNSETTLED]
        return found

    def pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to DEGREE neighbours per node: the nearest, less those that a kept one is nearer to."""
        places, square = self.points[candidates], self.square[candidates]
        far = (square + self.square[nodes][:, None]
               - 2 * np.matmul(places, self.points[nodes][:, :, None])[:, :, 0])
        far[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
        between = np.matmul(places, places.transpose(0, 2, 1))
        out, every = np.full((len(nodes), DEGREE), -1, np.int32), np.arange(len(nodes))
        left = far.copy()
        for i in range(DEGREE):
            pick = left.argmin(axis=1)
            some = left[every, pick] < np.inf
            if not some.any():
                break
            chosen = candidates[every, pick]
            out[some, i] = chosen[some]
            apart = square + square[every, pick][:, None] - 2 * between[every, pick]
            left[(RELAX**2 * apart <= far) | (candidates == chosen[:, None])] = np.inf
        return out

    def build(self, draw: np.random.Generator) -> None:
        """Edges between vectors that random groupings put together, and to long ones."""
        n = len(self.points)
        near = np.full((n, GROUPINGS * GROUP_EDGES), -1, np.int32)
        products = np.full((n, GROUPINGS * PRODUCTS), -1, np.int32)
        longest = np.argsort(self.points[:, -1], kind="stable")
        for i in range(GROUPINGS):
            for rows in alike(self.points, draw):
                far = self.distance(self.points[rows], rows)
                np.fill_diagonal(far, np.inf)
                best = rows[smallest(far, min(GROUP_EDGES, len(rows) - 1))]
                near[rows, i * GROUP_EDGES:i * GROUP_EDGES + best.shape[1]] = best
                others = np.union1d(rows, longest[i * GROUP:(i + 1) * GROUP])
                product = self.points[rows, :-1] @ self.points[others, :-1].T
                product[rows[:, None] == others] = -np.inf
                best = others[smallest(-product, min(PRODUCTS, len(others) - 1))]
                products[rows, i * PRODUCTS:i * PRODUCTS + best.shape[1]] = best
        parts = [np.arange(i, min(i + STEP, n)) for i in range(0, n, STEP)]
        kept = np.concatenate([self.pruned(part, near[part]) for part in parts])
        # each edge is offered to its other end as well, the nearest first
        source, rank = np.nonzero(kept >= 0)
        target = kept[source, rank]
        order = np.lexsort((rank, target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        offered = np.full((n, DEGREE), -1, np.int32)
        some = place < DEGREE
        offered[target[some], place[some]] = source[some]
        kept = np.concatenate([self.pruned(part, np.c_[kept[part], offered[part]]) for part in parts])
        self.edges = np.c_[kept, self.led(kept, near), products]

    def led(self, edges: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to LINKS more edges a vector, so that INCOMING edges lead to each from vectors near it.

        Vectors that still have none lead to each other in turn, the first entry to the first of them.
        """
        n = len(self.points)
        incoming = np.bincount(edges[edges >= 0], minlength=n)
        few = np.nonzero(incoming < INCOMING)[0]
        hosts = near[few]
        links = np.full((LINKS + 1, n), -1, np.int32)
        for turn, link in enumerate(links[:LINKS]):
            waiting = np.nonzero(incoming[few] < INCOMING)[0]
            for j in range(hosts.shape[1]):
                host = hosts[waiting, (turn + j) % hosts.shape[1]]
                free = (host >= 0) & (link[host] < 0)
                link[host[free]] = few[waiting[free]]
                placed = np.zeros(n, bool)
                placed[link[link >= 0]] = True
                waiting = waiting[~placed[few[waiting]]]
            incoming += np.bincount(link[link >= 0], minlength=n)
        if len(left := np.nonzero(incoming == 0)[0]):
            links[LINKS, self.entries[0]] = left[0]
            links[LINKS, left] = np.roll(left, -1)
        return links.T


def matrix(column, kind) -> np.ndarray:
    """An Arrow column of equally long lists as one array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors that are not null or zero and hold only finite numbers.

    Vectors of another length than most, which have no inner product with them, are left out.
    """
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and embedding is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false) and not isnan(x))")
    sizes = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def lifted(points: np.ndarray) -> np.ndarray:
    """A shard's vectors, scaled alike, with the coordinate that makes them equally long."""
    points = points / np.abs(points).max()
    square = np.einsum("nd,nd->n", points, points)
    return np.c_[points, np.sqrt(square.max() - square)]


def dealt(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their shard, one in each partition: bands of like length, cut into the shards they need.

    One row per band reaches the driver; doubles have room for a few hundred bands.
    """
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    vectors = written(vectors.withColumn("band", F.floor(F.log2(largest) / BAND).cast("int")), "vectors")
    bands, first = vectors.groupBy("band").agg(F.count("*").alias("n")).orderBy("band").collect(), 0
    rows, n = [], sum(b["n"] for b in bands)
    for b in bands:
        shards = max(-(-SHARDS * b["n"] // n), -(-b["n"] // SHARD_ROWS))
        rows.append((b["band"], first, shards))
        first += shards
    bands = vectors.sparkSession.createDataFrame(rows, "band int, first int, shards int")
    shard = F.col("first") + F.pmod(F.xxhash64(F.col("ids")[0]), "shards")
    return (vectors.join(F.broadcast(bands), "band").withColumn("shard", shard.cast("int"))
            .drop("band", "first", "shards").repartitionById(max(1, first), "shard"))


def build_graphs(vectors: DataFrame, k: int) -> DataFrame:
    """One row per distinct vector: shard, place, embedding, its smallest ids, neighbours' places."""
    rank = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (vectors.distinct().withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    schema = ("shard int, place int, embedding array<double>, ids array<bigint>, edges array<int>")
    target = arrow_schema(vectors.sparkSession, schema)

    def build(table: pa.Table) -> pa.Table:
        graph = Graph(lifted(matrix(table.column("embedding"), float)))
        return pa.table([table.column("shard"), pa.array(np.arange(table.num_rows, dtype=np.int32)),
                         table.column("embedding"), table.column("ids"),
                         pa.array(list(graph.edges))], names=target.names).cast(target)

    return written(dealt(distinct).groupBy("shard").applyInArrow(build, schema), "graphs")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank from 1, vec_id and score: each query's ``k`` nearest among ``vectors``.

    Nearest means the largest inner product in double precision; equal scores go by vec_id. A
    query's own id is no candidate. Repeated rows count once. Unusable vectors take no part.
    """
    vectors = written(usable(vectors), "usable")
    queries = usable(queries).distinct()
    graphs = build_graphs(vectors, k)
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    last = graphs.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    by_part = lambda df: (df.withColumn("part", (F.col("shard") * blocks + F.col("block")).cast("int"))
                          .drop("shard", "block").repartitionById((last + 1) * blocks, "part").groupBy("part"))
    asked = queries.select(every(last + 1).alias("shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                           F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    schema = "query_id bigint, ids array<bigint>, score double"
    target = arrow_schema(vectors.sparkSession, schema)

    def answer(shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not shard.num_rows or not asked.num_rows:
            return target.empty_table()
        shard = shard.sort_by("place")
        points, wanted = matrix(shard.column("embedding"), float), matrix(asked.column("query"), float)
        graph = Graph(lifted(points), matrix(shard.column("edges"), np.int32))
        scaled = wanted / np.abs(wanted).max(axis=1, keepdims=True)
        nearest = graph.settled(np.c_[scaled, np.zeros(len(wanted))], k + 1)
        rows, places, scores = [], [], []
        for start in range(0, len(wanted), STEP):
            part, found = wanted[start:start + STEP], nearest[start:start + STEP]
            score = np.matmul(points[found], part[:, :, None])[:, :, 0]
            score[found < 0] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
            found, score = np.take_along_axis(found, best, 1), np.take_along_axis(score, best, 1)
            row, column = np.nonzero(found >= 0)
            rows.append(row + start), places.append(found[row, column]), scores.append(score[row, column])
        return pa.table([asked.column("query_id").take(np.concatenate(rows)),
                         shard.column("ids").take(np.concatenate(places)),
                         pa.array(np.concatenate(scores))], names=target.names).cast(target)

    found = (by_part(graphs.withColumn("block", every(blocks))).cogroup(by_part(asked))
             .applyInArrow(answer, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector in the folder."""
    vectors = documents(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
