"""Similarity join of documents: Jaccard similarity of word n-grams, found by MinHash banding.

A document is the set of its n-grams of ``WORDS`` white-space separated words
in lower case; a shorter text is one n-gram.  Its MinHash signature is cut
into bands.  Number and length of the bands follow from the wanted recall at
the similarity threshold.  Documents that agree in a band meet in a shuffle on
the band's hash, and what hangs together over shared bands is verified on the
full n-gram sets.

Documents with equal n-gram sets form a class and take part as one; they are
counted, not paired.  A large group of near copies is verified in blocks whose
tasks return sums and a spanning set of links, never the pairs themselves, so
no row is made per pair and no partner is dropped.

NULL, empty and white-space texts have no n-grams and are linked to nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixaudit.llm.components import smallest_reachable
from pixaudit.llm.frames import stored, text_batches

WORDS = 5
HASHES = 100
BLOCK = 400  # documents of one group that a task compares with as many others
FILTER_BITS = 2 ** 26  # size limit of the id filter, 8 MB
MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(threshold: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at ``threshold`` meets with probability ``recall``."""
    for rows in range(hashes, 1, -1):
        bands = hashes // rows
        if 1 - (1 - threshold ** rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of ``text`` in order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def ngrams(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text's word hashes."""
    words = words.astype(np.uint64)
    if not len(words):
        return words
    n = min(WORDS, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ words[i:len(words) - n + 1 + i]) * MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _signatures(bands: int, rows: int):
    factors = np.random.default_rng(11).integers(1, 2 ** 63, bands * rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets, seen, out = [ngrams(w) for w in frame["words"]], [], []
            for s in sets:
                if not len(s):
                    seen.append(None)
                    out.append([])
                    continue
                least = factors * s[0]
                for at in range(0, len(s), 20_000):
                    least = np.minimum(least, (factors[:, None] * s[None, at:at + 20_000]).min(1))
                least = least.reshape(bands, rows)
                mixed = np.arange(1, bands + 1, dtype=np.uint64)
                for r in range(rows):
                    mixed = (mixed ^ least[:, r]) * MIX
                    mixed ^= mixed >> np.uint64(29)
                seen.append(hashlib.md5(s.tobytes()).hexdigest())
                out.append(mixed.astype(np.int64))
            yield pd.DataFrame({"id": frame["id"], "class": seen, "bands": out})

    return run


def common_sizes(sets: list[np.ndarray], columns: int = 20_000) -> np.ndarray:
    """Sizes of the pairwise intersections of ``sets``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    renumbered = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    for low in range(0, int(shared.sum()), columns):
        start, end = np.searchsorted(column, [low, low + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[start:end], column[start:end] - low] = 1
        product = part @ part.T
        np.fill_diagonal(product, 0)
        out += product
    return out


def _verified(threshold: float):
    def linked(own: pd.DataFrame, diagonal: bool) -> list[tuple]:
        """(document, smallest document it hangs together with, documents linked to it)."""
        own = own.sort_values(["side", "id"])
        ids, copies, side = own["id"].to_numpy(), own["copies"].to_numpy(), own["side"].to_numpy()
        common = common_sizes([np.frombuffer(s, np.uint64) for s in own["grams"]])
        sizes = np.diag(common)
        near = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
        np.fill_diagonal(near, False)
        if not diagonal:
            near &= side[:, None] != side[None, :]
        links = near @ copies
        root = ids.copy()
        while True:  # the smallest id spreads along the links
            spread = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(1))
            if (spread == root).all():
                break
            root = spread
        return [(int(i), int(r), int(n)) for i, r, n in zip(ids, root, links) if n]

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, a, b), own in frame.groupby(["component", "a", "b"], sort=False):
            if len(own) > 1:
                out += linked(own, a == b)
        return pd.DataFrame(out, columns=["id", "root", "links"]).astype("int64")

    return run


def possible_members(rows: DataFrame, members: DataFrame, n_members: int) -> DataFrame:
    """The rows of ``rows`` whose ``id`` may be in ``members``: all that are, and few that are not.

    The ids set bits of a bitmap that every task gets, so rows are dropped
    where they lie.  The bitmap has a size limit; beyond it more rows pass.
    """
    bits = min(FILTER_BITS, 32 * (n_members + 1))
    slot = F.pmod(F.xxhash64("id"), F.lit(bits))
    maps = (members.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col("bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns))


def join(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
         recall: float = 0.999) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id of the documents it hangs together with
    over links of at least ``threshold``; ``n_links`` counts the documents
    linked to it directly, exact copies included.  Ids must be whole numbers.
    """
    spark = documents.sparkSession
    texts = text_batches(documents).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashed = texts.select("id", word_hashes(F.col("text")).alias("words"))
    bands, rows = bands_for(threshold, recall)
    signed = stored(hashed.mapInPandas(_signatures(bands, rows), "id long, class string, bands array<long>"), "signatures")
    classes = stored(signed.where("class is not null").groupBy("class")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("bands").alias("bands")), "classes")

    met = classes.select("id", F.explode("bands").alias("band"))
    buckets = met.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    candidates = smallest_reachable(met.join(buckets, "band").select(F.col("id").alias("a"), "b"), "candidates")
    groups = candidates.groupBy("root").agg(F.count("*").alias("size"))
    members = stored(candidates.join(groups, "root").join(classes.select(F.col("id").alias("node"), "copies"), "node")
                     .select(F.col("node").alias("id"), F.col("root").alias("component"), "size", "copies"), "members")

    @F.pandas_udf("binary")
    def grams(words: pd.Series) -> pd.Series:
        return words.map(lambda w: ngrams(w).tobytes())

    n_blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), n_blocks).cast("int")
    n_members = members.count()
    tasks = 1 + n_members // (2 * BLOCK)
    # A document of block x meets every block: once as the smaller and once as the larger of the two.
    others = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    # The texts are joined, not their hashes: text is smaller once compressed.
    dealt = (possible_members(texts, members, n_members).join(members, "id").withColumn("grams", grams(word_hashes(F.col("text")))).drop("text")
             .withColumn("x", block).withColumn("y", others)
             .select("component", "id", "copies", "grams", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
                     (F.col("x") <= F.col("y")).alias("side"),
                     F.when(F.col("size") <= BLOCK, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                     .otherwise(F.xxhash64("component", F.least("x", "y"), F.greatest("x", "y"))).alias("task")))
    links = stored(dealt.groupBy("task").applyInPandas(_verified(threshold), "id long, root long, links long"), "links")

    roots = smallest_reachable(links.select(F.col("id").alias("a"), F.col("root").alias("b")), "linked")
    per_class = (classes.select("class", "id", "copies")
                 .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(roots.withColumnRenamed("node", "id"), "id", "left")
                 .select("class", F.coalesce("root", "id").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("id", "class").join(per_class, "class", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
