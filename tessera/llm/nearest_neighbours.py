"""Approximate nearest neighbours by inner product: a neighbour graph and greedy search in it.

*NN-descent* builds the graph.  Every row starts with its best partners of one small block.
Then, round by round, the neighbours of a row (those it lists, and those that list it) are
joined with each other, since neighbours of neighbours are likely neighbours; every row keeps
the best it has met.  Pairs that met in an earlier round are not compared again.

A *query* is a row of the graph.  Its search starts from its own list, and again and again
opens the best rows found that are not open yet: their neighbours come in, and the best stay.

All steps are joins of ids.  Vectors travel once to each block of rows that needs them, not
once for each pair, and no task holds more than a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import stored

#: Neighbours that a row lists, and as many at most that list it and take part in a join.
LISTED = 48
#: Rows compared with each other at the start.
START_BLOCK = 4096
#: Numbers that the vectors of one block hold at most, pairs that it compares, and least blocks.
BLOCK_NUMBERS, BLOCK_PAIRS, BLOCKS = 1 << 24, 1 << 22, 12
#: Descent ends when fewer than this share of all lists' places changed, or after so many rounds.
SETTLED, MOST_ROUNDS = 0.25, 20
#: Rows that a search keeps for each query, opens in each round, and its rounds.
POOL, OPENED, SEARCH_ROUNDS = 256, 64, 3

_EDGES = "node long, neighbour long, score float"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of equally many numbers as the rows of a table."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def best_of_each(node: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` best scored pairs of each node; ties go to the smaller other."""
    order = np.lexsort((other, -score, node))
    begins = np.flatnonzero(np.concatenate(([True], node[order][1:] != node[order][:-1]))) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < most]


def _edge_table(node, neighbour, score) -> pa.Table:
    return pa.table({"node": pa.array(node, pa.int64()), "neighbour": pa.array(neighbour, pa.int64()),
                     "score": pa.array(score, pa.float32())})


def best_in_block(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best partners of each row within the block."""
    found = []
    most = min(most, len(ids) - 1)
    for at in range(0, len(ids) if most > 0 else 0, 512):
        scores = vectors[at:at + 512] @ vectors.T
        own = np.arange(len(scores))
        scores[own, at + own] = -np.inf
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        found.append((np.repeat(ids[at:at + 512], most), ids[best].ravel(),
                      np.take_along_axis(scores, best, 1).ravel()))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (ids[:0], ids[:0], vectors[:0, 0])


def joined_neighbours(owner: np.ndarray, member: np.ndarray, fresh: np.ndarray, vectors: np.ndarray,
                      bound: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Pairs of members of one owner that would enter the list of the first of them.

    ``member`` is a row number of ``vectors``; ``bound`` has the lowest score in each row's full
    list.  Pairs without a ``fresh`` member have been compared before.
    """
    order = np.argsort(owner, kind="stable")
    begins = np.flatnonzero(np.concatenate(([True], owner[order][1:] != owner[order][:-1])))
    sizes = np.diff(np.append(begins, len(order)))
    places = np.arange(len(order)) - np.repeat(begins, sizes)
    rows = np.repeat(np.arange(len(begins)), sizes)
    # The last row stands for empty places.
    table = np.full((len(begins), sizes.max()), len(vectors))
    table[rows, places] = member[order]
    new = np.zeros(table.shape, bool)
    new[rows, places] = fresh[order]
    vectors = np.concatenate((vectors, np.zeros((1, vectors.shape[1]), np.float32)))
    bound = np.append(bound, np.float32(np.inf))
    first, second, score = [], [], []
    for at in range(0, len(table), 128):
        t, f = table[at:at + 128], new[at:at + 128]
        x = vectors[t]
        scores = x @ x.transpose(0, 2, 1)
        scores[np.broadcast_to((t == len(vectors) - 1)[:, None, :], scores.shape)] = -np.inf
        g, i, j = np.nonzero((scores > bound[t][:, :, None]) & (f[:, :, None] | f[:, None, :]))
        a, b = t[g, i], t[g, j]
        apart = a != b
        first.append(a[apart])
        second.append(b[apart])
        score.append(scores[g, i, j][apart])
    a, b, score = np.concatenate(first), np.concatenate(second), np.concatenate(score)
    once = np.unique(a * len(vectors) + b, return_index=True)[1]
    a, b, score = a[once], b[once], score[once]
    best = best_of_each(a, b, score, most)
    return a[best], b[best], score[best]


def _block(key: str, count: int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(count))


def _block_count(owners: int, members: int, rows: int, width: int) -> int:
    """Blocks for ``owners`` with so many ``members`` each, out of ``rows`` vectors.

    A block never holds a vector twice, so a small table fits into any block.
    """
    pairs = owners * members
    return math.ceil(max(BLOCKS, pairs / BLOCK_PAIRS, pairs * width / BLOCK_NUMBERS if rows * width > BLOCK_NUMBERS else 0))


def _with_vectors(pairs: DataFrame, vectors: DataFrame, run: Callable[[pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """``run`` over each block of ``pairs`` (``block``, ``owner``, ``member``, ``flag``) with the
    members' vectors.

    ``run`` gets one row for each member of the block: its columns in ``vectors``, and lists of
    the owners that it stands beside and of their flags.
    """
    needed = pairs.groupBy("block", "member").agg(F.collect_list(F.struct("owner", "flag")).alias("beside"))
    rows = needed.join(vectors.withColumnRenamed("node", "member"), "member").select(
        "block", "member", *[c for c in vectors.columns if c != "node"],
        F.col("beside.owner").alias("owners"), F.col("beside.flag").alias("flags"))
    return rows.groupBy("block").applyInArrow(run, schema)


def _beside(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, row numbers of their members, and flags."""
    owners = rows["owners"].combine_chunks()
    member = np.repeat(np.arange(len(rows)), owners.value_lengths().to_numpy())
    return (owners.flatten().to_numpy(), member,
            rows["flags"].combine_chunks().flatten().to_numpy(zero_copy_only=False))


def _start(rows: pa.Table) -> pa.Table:
    vectors = _matrix(rows["vector"]).astype(np.float32, copy=False)
    return _edge_table(*best_in_block(rows["node"].to_numpy(), vectors, LISTED))


def _join(rows: pa.Table) -> pa.Table:
    owner, member, fresh = _beside(rows)
    a, b, score = joined_neighbours(owner, member, fresh, _matrix(rows["vector"]).astype(np.float32, copy=False),
                                    rows["bound"].to_numpy(), LISTED)
    ids = rows["member"].to_numpy()
    return _edge_table(ids[a], ids[b], score)


def _lists(edges: DataFrame) -> DataFrame:
    """The best neighbours of each node, each once; ``fresh`` if no earlier list had it."""
    once = edges.groupBy("node", "neighbour").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    best_first = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    return (once.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= LISTED)
            .select("node", "neighbour", "score", "fresh"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each node as ``owner`` of its neighbours, and of the nearest that list it."""
    nearest_first = Window.partitionBy("neighbour").orderBy(F.desc("score"), "node")
    listing = edges.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= LISTED)
    return edges.select(F.col("node").alias("owner"), F.col("neighbour").alias("member"), "fresh").unionByName(
        listing.select(F.col("neighbour").alias("owner"), F.col("node").alias("member"), "fresh"))


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """The :data:`LISTED` nearest neighbours that NN-descent finds for each row of ``vectors``.

    ``vectors`` has ``node`` (long, each once) and ``vector`` (equally many numbers).  Returns
    ``node``, ``neighbour``, ``score`` and ``fresh`` (found in the last round).
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = math.ceil(count / START_BLOCK)
    # Two ways to cut the rows into blocks, or no list would lead out of its block.
    starts = [vectors.withColumn("block", _block("node", blocks, seed)).groupBy("block").applyInArrow(_start, _EDGES)
              for seed in range(2 if blocks > 1 else 1)] if blocks else [
        vectors.select("node", F.col("node").alias("neighbour"), F.lit(0).cast("float").alias("score"))]
    fresh = [s.withColumn("fresh", F.lit(True)) for s in starts]
    edges = stored(_lists(fresh[0].unionByName(fresh[1]) if len(fresh) > 1 else fresh[0]), "neighbours")
    joins = _block_count(count, 2 * LISTED, count, width or 1)
    for _ in range(MOST_ROUNDS if blocks > 1 else 0):
        bounds = edges.groupBy("node").agg(F.min("score").alias("low"), F.count("*").alias("n")).select(
            "node", F.when(F.col("n") == LISTED, F.col("low")).otherwise(float("-inf")).cast("float").alias("bound"))
        members = _both_ways(edges).select(_block("owner", joins).alias("block"), "owner", "member",
                                           F.col("fresh").alias("flag"))
        better = _with_vectors(members, vectors.join(bounds, "node"), _join, _EDGES)
        edges = stored(_lists(edges.withColumn("fresh", F.lit(False)).unionByName(
            better.withColumn("fresh", F.lit(True)))), "neighbours")
        if edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0] < SETTLED:
            break
    return edges


_POOL = "query long, node long, score double, rank int, opened boolean, opening boolean"


def _ranked(rows: pa.Table) -> pa.Table:
    """The best rows found for each query of a block, and those to open next."""
    query, member, opened = _beside(rows)
    ids, vectors = rows["member"].to_numpy(), _matrix(rows["vector"])
    # One row for each pair, the opened one first.
    order = np.lexsort((~opened, member, query))
    order = order[np.concatenate(([True], (np.diff(query[order]) != 0) | (np.diff(member[order]) != 0)))]
    query, member, opened = query[order], member[order], opened[order]
    own = ids[member] == query
    at = dict(zip(query[own].tolist(), member[own].tolist(), strict=True))
    query, member, opened = query[~own], member[~own], opened[~own]
    mine = np.array([at[q] for q in query.tolist()], np.int64)
    score = np.concatenate([np.zeros(0)] + [
        np.einsum("ij,ij->i", vectors[member[s:s + 8192]].astype(float), vectors[mine[s:s + 8192]].astype(float))
        for s in range(0, len(query), 8192)])
    best = best_of_each(query, ids[member], score, POOL)
    query, node, score, opened = query[best], ids[member[best]], score[best], opened[best]
    begins = np.searchsorted(query, query)
    waiting = np.cumsum(~opened)
    waiting -= (waiting - ~opened)[begins] if len(begins) else 0
    opening = ~opened & (waiting <= OPENED)
    return pa.table({"query": query, "node": node, "score": score,
                     "rank": (np.arange(len(query)) - begins + 1).astype(np.int32),
                     "opened": opened | opening, "opening": opening})


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest rows that greedy search finds for each query, a ``node`` of ``queries``.

    Returns ``query``, ``rank`` (from 1), ``node`` and ``score``.
    """
    links = stored(_both_ways(graph).select("owner", "member"), "neighbour-links")
    asked = queries.select(F.col("node").alias("query"))
    itself = asked.select("query", F.col("query").alias("node"), F.lit(True).alias("opened"))
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = _block_count(queries.count(), POOL + OPENED * 2 * LISTED, rows, width or 1)
    found = asked.join(links, asked["query"] == links["owner"]).select(
        "query", F.col("member").alias("node"), F.lit(False).alias("opened"))
    for step in range(SEARCH_ROUNDS + 1):
        pairs = found.unionByName(itself).select(_block("query", blocks).alias("block"), F.col("query").alias("owner"),
                                                 F.col("node").alias("member"), F.col("opened").alias("flag"))
        pool = stored(_with_vectors(pairs, vectors, _ranked, _POOL), "found")
        if step < SEARCH_ROUNDS:
            opened = pool.filter("opening").join(links, F.col("node") == links["owner"])
            found = pool.select("query", "node", "opened").unionByName(
                opened.select("query", F.col("member").alias("node"), F.lit(False).alias("opened")))
    return pool.filter(F.col("rank") <= most).select("query", "rank", "node", "score")


def usable_vectors(rows: DataFrame, node: str, vector: str) -> DataFrame:
    """``node`` and ``vector`` of the rows that can be searched.

    Null ids, null, empty and zero vectors, and those with a null or non-finite number take no part,
    nor do vectors of another length than most have.  Of rows with one id the least vector counts.
    """
    fine = rows.select(F.col(node).cast("long").alias("node"), F.col(vector).alias("vector")).filter(
        F.col("node").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("vector", lambda x: x != 0)).groupBy("node").agg(F.min("vector").alias("vector"))
    fine = stored(fine, "vectors")
    usual = fine.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return fine if usual is None else fine.filter(F.size("vector") == usual.width)


def nearest_neighbours(rows: DataFrame, queries: Column, most: int = 20, node: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``most`` rows with the largest inner product with each row for which ``queries`` holds.

    A row is never its own neighbour.  ``queries`` is a condition on ``node``.  Returns ``query``,
    ``rank`` (from 1, ties to the smaller id), ``node`` and ``score`` (the inner product in double
    precision).  See :func:`usable_vectors` for rows that take no part.  ``most`` is at most
    :data:`LISTED`, so that a table of one block is searched exactly.
    """
    if most > LISTED:
        raise ValueError(f"a search returns at most {LISTED} neighbours")
    vectors = usable_vectors(rows, node, vector)
    asked = vectors.select(F.col("node").alias(node)).filter(queries).select(F.col(node).alias("node"))
    return search(neighbour_graph(vectors), vectors, asked, most)
