"""Exact top-k search by inner product with MaxScore pruning.

The components of a vector are its terms; the posting list of a term holds
its value in every candidate.  Queries and candidates are dealt into blocks,
and each pair of blocks is one shard.  In a shard the terms of a query are
ordered by how much they can add to a score.  The essential terms are those
without which no candidate can reach the k-th best score so far: their lists
are traversed for all candidates.  The other terms are probed only for
candidates that still compete.  Long vectors come first, so that the k-th best
score rises early.  The best of all shards are merged.

Vectors that are NULL or hold NULL, NaN or infinite components take no part.
Shorter vectors count as filled with zeros.  Ties go to the smaller id.  Rows
that repeat id and vector count once.  Different vectors under one id are
queries and candidates of their own, and each is a candidate of the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.llm.frames import stored

QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 8_000
PROBED_AT_ONCE = 8
READ_AT_ONCE = 2_000


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or NULL where one is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def competing(query: np.ndarray, lists: np.ndarray, high: np.ndarray, low: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the candidates in ``lists`` (a row per term) that reach ``floor``.

    ``high`` and ``low`` bound the values of each term.
    """
    most, least = np.maximum(query * high, query * low), np.minimum(query * high, query * low)
    if most.sum() < floor:
        return np.zeros(0, int), lists[:0].ravel()
    order = np.argsort(least - most, kind="stable")
    rest = np.concatenate([np.cumsum(most[order][::-1])[::-1], [0]])  # what terms from here on can add
    # Terms after the essential ones cannot lift a candidate with the least essential values to the floor.
    reach = np.concatenate([[0], np.cumsum(least[order])]) + rest
    essential = int(np.argmax(reach < floor)) if (reach < floor).any() else len(order)
    alive = np.arange(lists.shape[1])
    if essential == len(order):
        scores = query @ lists
    else:
        scores = query[order[:essential]] @ lists[order[:essential]]
    for at in range(essential, len(order), PROBED_AT_ONCE):
        keep = scores + rest[at] >= floor
        alive, scores = alive[keep], scores[keep]
        terms = order[at:at + PROBED_AT_ONCE]
        scores = scores + query[terms] @ lists[np.ix_(terms, alive)]
    keep = scores >= floor
    return alive[keep], scores[keep]


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int) -> list[tuple]:
    """(place of the query, candidate, score) of the ``k`` best candidates of each query, ties by smaller id."""
    order = np.argsort(-(values.astype(float) ** 2).sum(1), kind="stable")
    parts = []
    for at in range(0, len(order), READ_AT_ONCE):
        rows = order[at:at + READ_AT_ONCE]
        parts.append((ids[rows], np.ascontiguousarray(values[rows].T), values[rows].max(0), values[rows].min(0)))
    out = []
    for place, (query_id, query) in enumerate(zip(query_ids, queries)):
        best_ids, best_scores, floor = ids[:0], values[:0, :1].ravel(), -np.inf
        for part_ids, lists, high, low in parts:
            found, scores = competing(query, lists, high, low, floor)
            same = np.flatnonzero(part_ids[found] == query_id)
            own = same[(lists[:, found[same]].T == query).all(1)]
            found, scores = np.delete(found, own), np.delete(scores, own)
            best_ids, best_scores = np.concatenate([best_ids, part_ids[found]]), np.concatenate([best_scores, scores])
            kept = np.lexsort((best_ids, -best_scores))[:k]
            best_ids, best_scores = best_ids[kept], best_scores[kept]
            floor = best_scores[-1] if len(kept) == k else -np.inf
        out += [(place, i, int(score)) for i, score in zip(best_ids, best_scores)]
    return out


def _dense(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id``, ``rank`` from 1, ``id_col`` and ``score``."""
    rows = (vectors.select(F.col(id_col).alias("id"), quantised(F.col(vector_col), scale).alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("q")).where("v is not null")
            .groupBy("id", "v").agg(F.max("q").alias("q")).withColumn("row", F.xxhash64("id", "v")))
    rows = stored(rows, "vectors")  # read three times
    n, n_queries = rows.agg(F.count("*"), F.count_if("q")).first()
    across, down = 1 + n_queries // QUERY_BLOCK, 1 + n // CANDIDATE_BLOCK
    block = lambda blocks, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.select("id", "v", block(down, 1).alias("down")).withColumn("across", each(across))
    queries = rows.where("q").select("id", "row", "v", block(across, 2).alias("across")).withColumn("down", each(down))

    def shard(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        columns = ["row", "query_id", id_col, "score"]
        if not len(own) or not len(others):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        width = max(map(len, [*own["v"], *others["v"]]))
        q, x = _dense(own["v"], width), _dense(others["v"], width)
        if width and np.abs(q).max() * np.abs(x).max() * width >= 2 ** 53:  # beyond exact doubles
            q, x = q.astype(object), x.astype(object)
            q, x = np.vectorize(int, otypes=[object])(q), np.vectorize(int, otypes=[object])(x)
        found = best_of_shard(own["id"].to_numpy(), q, others["id"].to_numpy(), x, k)
        places = [place for place, _, _ in found]
        return pd.DataFrame({"row": own["row"].to_numpy()[places], "query_id": own["id"].to_numpy()[places],
                             id_col: [i for _, i, _ in found], "score": [score for _, _, score in found]}).astype("int64")

    best = (queries.groupBy("across", "down").cogroup(candidates.groupBy("across", "down"))
            .applyInPandas(shard, f"row long, query_id long, {id_col} long, score long"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), id_col)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
