"""Ranked lexical search by the Best Position Algorithm.

Each search item is a set of terms, and every term has a list of documents in
the order of the term's impact on their scores.  An item reads its lists in
parallel from the top.  A document met for the first time is looked up in all
lists at once, which also reveals its positions there.  The best position of a
list is the last one before which all have been seen.  No unseen document can
score more than the sum of the impacts that follow the best positions, so the
item stops as soon as that sum is strictly below its k-th best score; with a
tie it reads on.

Documents are dealt into shards by their row and items into blocks; each shard
ranks each block, and the best of all shards are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.llm.frames import stored, text_batches

POSTINGS_PER_SHARD = 2_000_000
TERMS_PER_BLOCK = 500_000  # of the items that one task ranks
CELLS = 4_000_000  # size of one item's table of impacts; longer items take the documents in slices
STEP = 64
LETTERS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: str | None) -> list[str]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(LETTERS).decode().split(" ")


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences per row and term; the empty term stands for the whole text."""
    for frame in frames:
        for at in range(0, len(frame), 200):
            rows, ids, lengths, words, times = [], [], [], [], []
            for row, doc_id, text in zip(*(frame[c].iloc[at:at + 200] for c in ("row", "id", "text"))):
                counts = Counter(terms(text))
                counts.pop("", None)
                n = counts.total()
                if n:
                    counts[""] = n
                    rows += [row] * len(counts)
                    ids += [doc_id] * len(counts)
                    lengths += [n] * len(counts)
                    words += counts.keys()
                    times += counts.values()
            yield pd.DataFrame({"row": rows, "id": pd.array(ids, "Int64"), "n": lengths, "term": words, "tf": times})


class ImpactLists:
    """The postings of one shard: per term, its documents by falling impact."""

    def __init__(self, postings: pd.DataFrame):
        _, first, column = np.unique(postings["row"].to_numpy(), return_index=True, return_inverse=True)
        self.ids = postings["id"].to_numpy()[first]
        term, impact = postings["term_no"].to_numpy(), postings["impact"].to_numpy()
        order = np.lexsort((column, -impact, term))
        self.columns, self.impacts = column[order], impact[order]
        self.terms, starts = np.unique(term[order], return_index=True)
        self.ends = np.append(starts, len(order))

    def best(self, wanted: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(document ids, scores) of the ``k`` best documents for the terms ``wanted``."""
        at = np.searchsorted(self.terms, wanted)
        here = (at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == wanted) & (weights > 0)
        lists = [(self.columns[self.ends[i]:self.ends[i + 1]], self.impacts[self.ends[i]:self.ends[i + 1]]) for i in at[here]]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        width = max(1, CELLS // max(1, len(lists)))
        for low in range(0, len(self.ids) if lists else 0, width):
            part = lists
            if width < len(self.ids):
                inside = [(c >= low) & (c < low + width) for c, _ in lists]
                part = [(c[i] - low, u[i]) for (c, u), i in zip(lists, inside)]
            columns, more = best_positions(part, weights[here], min(width, len(self.ids) - low), self.ids[low:low + width], k)
            ids, scores = np.concatenate([ids, self.ids[low + columns]]), np.concatenate([scores, more])
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def best_positions(lists: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n: int, ids: np.ndarray, k: int,
                   step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """(columns, scores) of the ``k`` best of ``n`` documents, ties by smaller id.

    ``lists`` holds each term's documents (columns from 0 to ``n``) by falling
    impact, with the impacts.
    """
    own = np.arange(len(lists))[:, None]
    by_position = np.zeros((len(lists), n + 1), np.int64)  # impacts in reading order, 0 after the end
    by_column = np.zeros((len(lists), n), np.int64)
    position = np.full((len(lists), n), n + 1, np.int32)
    for i, (columns, impacts) in enumerate(lists):
        by_position[i, :len(columns)] = impacts
        by_column[i, columns] = impacts
        position[i, columns] = np.arange(len(columns))
    seen = np.zeros((len(lists), n + 2), bool)  # the last cell takes documents that a list lacks
    new = np.ones(n, bool)
    found, scores = np.empty(0, int), np.empty(0, np.int64)
    at = 0
    while at < n:
        met = np.zeros(n, bool)
        for columns, _ in lists:
            met[columns[at:at + step]] = True
        read = np.flatnonzero(met & new)
        new &= ~met
        seen[own, position[:, read]] = True
        found, scores = np.append(found, read), np.append(scores, weights @ by_column[:, read])
        if len(found) > k:
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            found, scores = found[keep], scores[keep]
        at, step = at + step, 2 * step
        reach = weights @ by_position[own[:, 0], seen[:, :n + 1].argmin(1)]
        if reach == 0 or len(found) >= k and reach < scores.min():
            break
    order = np.lexsort((ids[found], -scores))[:k]
    order = order[scores[order] > 0]
    return found[order], scores[order]


def _ranked(k: int):
    def run(postings: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(postings) and len(items):
            lists = ImpactLists(postings)
            for item, own in items.groupby("item_id", sort=False):
                out += [(item, d, s) for d, s in zip(*lists.best(own["term_no"].to_numpy(), own["weight"].to_numpy(), k))]
        return pd.DataFrame(out, columns=["item_id", "id", "score"]).astype("int64")

    return run


def search(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: ``item_col``, ``rank`` from 1, ``id_col`` and ``score``.

    Scores are whole numbers in the manner of BM25: a term adds its weight,
    floor(1000 ln((2N + 2) / (2 df + 1))), times a measure of its occurrences
    that falls with the document's length.  Ties go to the smaller id, and
    documents that score 0 are left out.

    NULL and empty texts have no terms; such documents don't count in N and
    the mean length, and such items have no rows.  Items that repeat a text
    under one id count once; different texts under one id make up one item.
    Every row of ``documents`` is a document of its own, so repeated rows fill
    several ranks; rows without an id are counted but not returned.  Ids must
    be whole numbers; other columns are ignored.
    """
    word = F.regexp_extract_all(F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    wanted = (items.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("item_id is not null")
              .distinct().select("item_id", F.explode(word).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("times")))
    every = wanted.select("term").distinct().withColumn("term_no", F.monotonically_increasing_id())
    vocabulary = stored(every.union(every.sparkSession.createDataFrame([("", -1)], "term string, term_no long")), "item-terms")

    texts = (text_batches(documents).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                            F.col(text_col).alias("text")))
    postings = stored(texts.mapInPandas(_counted, "row long, id long, n long, term string, tf long")
                      .join(vocabulary, "term").drop("term"), "postings")
    frequency = stored(postings.groupBy("term_no").agg(F.count("*").alias("df"), F.sum("tf").alias("total")), "term-frequencies")
    whole = frequency.where("term_no = -1").first()
    n_docs, length = (whole.df, whole.total) if whole else (0, 1)
    shards = 1 + (frequency.agg(F.sum("df")).first()[0] or 0) // POSTINGS_PER_SHARD
    blocks = 1 + wanted.count() // TERMS_PER_BLOCK
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weighted = (wanted.join(vocabulary, "term").join(frequency, "term_no")
                .select("item_id", "term_no", (weight * F.col("times")).alias("weight"), each(shards).alias("shard"),
                        F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")))
    impact = F.expr(f"(1000000000 * tf) div (1000 * tf + 8 * (25 + (75 * n * {n_docs}L) div {length}L))")
    dealt = (postings.where("term_no >= 0 and id is not null")
             .select(F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "row", "id", "term_no", impact.alias("impact"),
                     each(blocks).alias("block")))
    best = (dealt.groupBy("shard", "block").cogroup(weighted.groupBy("shard", "block"))
            .applyInPandas(_ranked(k), "item_id long, id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
