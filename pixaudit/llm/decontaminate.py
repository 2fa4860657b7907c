"""Benchmark leaks in documents, found by greedy string tiling.

Documents and benchmark items are compared as words in lower case.  Windows of
``SEED`` words are compared by their Karp-Rabin hashes.  A join on the hashes
brings together every document and item that share windows.  For such a pair
the longest common run of unmarked words is marked in both, again and again,
until none of ``SEED`` words is left.  The share of marked words of the item is
its coverage; it does not depend on the order in which the document holds the
passages.

Items with fewer than ``SEED`` words, and NULL or empty texts, match nothing.
Rows of the benchmark that repeat id and text count once.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixaudit.llm.frames import free_name, stored, text_batches

SEED = 5
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 2 ** 27  # at most; a larger benchmark lets more windows through to the join, which is exact


class WordHashes(dict):
    """64-bit hashes of words, remembered for the common ones."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 30:
            if len(self) >= 200_000:
                self.clear()
            self[word] = value
        return value


WORD_HASHES = WordHashes()


def window_hashes(text: str) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``SEED`` words, modulo 2**64, as signed numbers."""
    words = np.fromiter(map(WORD_HASHES.__getitem__, WORD.findall(text.lower())), np.uint64)
    if len(words) < SEED:
        return np.zeros(0, np.int64)
    out = np.zeros(len(words) - SEED + 1, np.uint64)
    for i in range(SEED):
        out = out * BASE + words[i:len(words) - SEED + 1 + i]
    return out.view(np.int64)


def common_runs(item: np.ndarray, document: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int]]:
    """(words, place in the item, place in the document) of the longest runs of equal windows.

    ``document`` holds windows of the document and ``at`` their ascending
    places.  Memory grows with the windows, not with their pairs.
    """
    follows = np.diff(at, prepend=at[0] - 2) == 1
    length = np.zeros(len(document), np.int64)
    runs = []
    for p in range(len(item) + 1):
        longer = np.zeros_like(length)
        if p < len(item):
            longer[1:] = length[:-1]
            longer = np.where(document == item[p], longer * follows + 1, 0)
        goes_on = np.append(follows[1:] & (longer[1:] > 0), False)
        for j in np.flatnonzero((length > 0) & ~goes_on).tolist():
            n = int(length[j])
            runs.append((n + SEED - 1, p - n, int(at[j]) - n + 1))
        length = longer
    return runs


def tile(item: np.ndarray, document: np.ndarray, at: np.ndarray) -> int:
    """Words of the item covered by tiles, given the item's windows and those of the document that are among them."""
    if not len(document):
        return 0
    order = np.argsort(at, kind="stable")
    document, at = document[order], at[order]
    at = np.cumsum(np.minimum(np.diff(at, prepend=at[0]), SEED))  # words between passages don't matter
    heap = [(-n, p, q) for n, p, q in common_runs(item, document, at)]
    heapq.heapify(heap)
    in_item = np.zeros(len(item) + SEED - 1, bool)
    in_document = np.zeros(int(at[-1]) + SEED, bool)
    while heap and not in_item.all():
        n, p, q = heapq.heappop(heap)
        taken = in_item[p:p - n] | in_document[q:q - n]
        if not taken.any():
            in_item[p:p - n] = in_document[q:q - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[1], taken, [1]])))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= SEED:
                heapq.heappush(heap, (int(start - end), p + int(start), q + int(start)))
    return int(in_item.sum())


@F.pandas_udf(T.ArrayType(T.LongType()))
def windows(texts: pd.Series) -> pd.Series:
    """All windows of each text, in order."""
    return pd.Series([window_hashes(t) for t in texts], dtype=object)


def window_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``seed``, of at most ``FILTER_BITS`` bits whatever the number of rows."""
    bits = min(FILTER_BITS, 1 << max(1_000, 64 * seeds.count()).bit_length())
    place = F.explode(F.array(F.col("seed").bitwiseAND(bits - 1), F.shiftright("seed", 32).bitwiseAND(bits - 1)))
    chunks = seeds.select(place.alias("bit")).groupBy(F.shiftright("bit", 6).alias("chunk")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("value")).toArrow()
    out = np.zeros(bits // 64, "<i8")
    out[chunks["chunk"].to_numpy()] = chunks["value"].to_numpy()
    return out.view(np.uint8)


def _shared_windows(known: np.ndarray):
    last = 8 * len(known) - 1

    @F.pandas_udf("array<struct<at:bigint,seed:bigint>>")
    def shared(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            seeds = window_hashes(text)
            kept = np.ones(len(seeds), bool)
            for place in (seeds & last, (seeds >> 32) & last):
                kept &= (known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            out.append([{"at": i, "seed": int(seeds[i])} for i in np.flatnonzero(kept).tolist()])
        return pd.Series(out, dtype=object)

    return shared


@F.pandas_udf(T.DoubleType())
def coverage(item: pd.Series, seeds: pd.Series, at: pd.Series) -> pd.Series:
    """Share of the item's words that tiles cover."""
    return pd.Series([tile(np.asarray(i), np.asarray(s), np.asarray(a)) / (len(i) + SEED - 1) for i, s, a in zip(item, seeds, at)],
                     dtype=float)


def text_key(text: Column) -> Column:
    """What stands for a text in the table of leaks."""
    return F.sha2(text, 256)


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``text_key``, ``item_id`` and ``coverage`` of every distinct text and the items of which it covers at least ``threshold``.

    Both tables may be of any size.  Only windows that may occur in the
    benchmark leave the task that reads a document.
    """
    items = stored(text_batches(benchmark).select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
                   .where("text is not null").dropDuplicates()
                   .select(F.sha2(F.concat_ws(" ", F.col("item_id").cast("string"), "text"), 256).alias("item"), "item_id",
                           windows("text").alias("windows")).where("size(windows) > 0"), "benchmark-windows")
    seeds = items.select("item", F.explode("windows").alias("seed")).groupBy("seed", "item").agg(F.count("*").alias("n"))
    known = window_filter(seeds.select("seed").distinct())
    hits = stored(text_batches(documents).where(F.col(text_col).isNotNull())
                  .select(text_key(F.col(text_col)).alias("text_key"), _shared_windows(known)(text_col).alias("hits"))
                  .where("size(hits) > 0").dropDuplicates(["text_key"]), "shared-windows")
    pairs = (hits.select("text_key", F.inline("hits")).join(seeds, "seed")
             .groupBy("text_key", "item").agg(F.collect_list(F.struct("at", "seed")).alias("hits"), F.sum("n").alias("n")))
    enough = F.col("n") * SEED >= threshold * (F.size("windows") + SEED - 1)  # a tile of n words has at least n / SEED windows
    found = pairs.join(items, "item").where(enough).select(
        "text_key", "item_id", coverage("windows", "hits.seed", "hits.at").alias("coverage"))
    return stored(found.where(F.col("coverage") >= threshold), "leaks")


def add_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, text_col: str = "text",
              item_col: str = "item_id", item_text_col: str = "text", out_col: str = "leaks") -> DataFrame:
    """Add ``out_col``: the items (``item_id``, ``coverage``) of which a document covers at least ``threshold``.

    A column of that name is replaced.
    """
    key = free_name(documents, "text_key")
    leaks = find_leaks(documents, benchmark, threshold, text_col, item_col, item_text_col)
    found = free_name(documents, "found")
    per_text = leaks.groupBy(F.col("text_key").alias(key)).agg(F.sort_array(F.collect_list(F.struct("item_id", "coverage"))).alias(found))
    columns = [c for c in documents.columns if c.lower() != out_col.lower()]
    return documents.withColumn(key, text_key(F.col(text_col))).join(per_text, key, "left").select(
        *columns, F.coalesce(found, F.array().cast("array<struct<item_id:bigint,coverage:double>>")).alias(out_col))
