"""Near-duplicate documents by SetSketch: registers, bands, a likelihood test, then the full sets.

A document is the set of its ``words``-word shingles.  Every register of its
sketch keeps the exponentially spaced, truncated minimum of one hash function
over the set, in one byte.  Registers of parts of a text merge by their
maximum, so a text of any length is sketched piece by piece.

1. Documents with equal sets form a class and take part as one.
2. Classes that agree in all registers of a band meet.  Number and length of
   the bands follow from the wanted recall at the threshold.
3. Of those that meet, the registers and the set sizes together give the
   likelihood of every similarity.  Only pairs that are far likelier to lie
   below the threshold are let go.
4. What still hangs together is compared on the full sets.  Tasks return one
   row per document, never the pairs.

Groups beyond ``BLOCK`` documents are dealt into parts that all hold the
group's first document.  Documents that do not join the main part of their
group this way are then compared with every other one, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.components import smallest_reachable
from pixaudit.llm.frames import stored, text_batches
from pixaudit.llm.near_join import common_sizes, possible_members

BASE, RATE = 1.1, 20.0  # spacing of the register values, rate of the exponential hash values
REGISTERS = 252
BLOCK = 400  # documents that one task compares with as many others
SMALL_BUCKET = 50  # up to here all pairs of a bucket are tested on their registers
ROWS_PER_TASK = 20_000
LET_GO = 12.5  # log likelihood ratio, the same as five standard deviations
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(5).integers(1, 2 ** 63, REGISTERS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def larger_share(x: np.ndarray | float) -> np.ndarray | float:
    """Probability that a register of one set exceeds that of another which lacks a share ``x`` of the union."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def bands_for(similarity: float, recall: float) -> tuple[int, int]:
    """(bands, rows): the longest bands in which two sets of equal size meet with probability ``recall``."""
    equal = 1 - 2 * larger_share((1 - similarity) / 2)
    for rows in range(REGISTERS, 1, -1):
        bands = REGISTERS // rows
        if 1 - (1 - equal ** rows) ** bands >= recall:
            return bands, rows
    return REGISTERS, 1


class Shingler:
    """Sorted distinct shingle hashes of texts; remembers the hashes of words between texts."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
        if len(self.known) > 500_000:
            self.known.clear()
        known = self.known
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if not len(hashes):
            return hashes
        n = min(self.words, len(hashes))
        out = np.full(len(hashes) - n + 1, n, np.uint64)
        for i in range(n):
            out = (out ^ hashes[i:len(hashes) - n + 1 + i]) * MIX
            out ^= out >> np.uint64(32)
        return np.unique(out)


def sketch(shingles: np.ndarray, piece: int = 2_000) -> np.ndarray:
    """The registers of a set that is not empty."""
    registers = np.zeros(REGISTERS, np.uint8)
    for at in range(0, len(shingles), piece):
        least = (FACTORS[:, None] * shingles[None, at:at + piece]).min(1)
        exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 64) / RATE
        registers = merge(registers, np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8))
    return registers


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def may_reach(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches (rows of ``a`` and ``b``) may belong to sets of at least this Jaccard similarity.

    The numbers of larger, smaller and equal registers give, with the sizes,
    the likelihood of every similarity on a grid.
    """
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (sizes_a / (sizes_a + sizes_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.minimum(np.unique([*np.linspace(0, 1, 41), similarity])[None, :], most)
    up = np.maximum(larger_share(share - (1 - share) * grid), 1e-9)
    down = np.maximum(larger_share(1 - share - share * grid), 1e-9)
    equal = np.maximum(1 - up - down, 1e-9)
    likelihood = larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(equal)
    reached = np.where(grid >= similarity - 1e-9, likelihood, -np.inf).max(1)
    return reached >= likelihood.max(1) - LET_GO


def _spread(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``nodes`` hangs together with over links between positions ``a`` and ``b``."""
    distinct, at = np.unique(nodes, return_inverse=True)
    root, a, b = np.arange(len(distinct)), at[a], at[b]
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return distinct[root[at]]


def _sketched(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                s = shingler(text)
                rows.append((len(s), hashlib.md5(s.tobytes()).digest(), sketch(s).tobytes()) if len(s) else (0, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "class", "registers"])
            yield out.assign(id=frame["id"].to_numpy())[["id", "n_shingles", "class", "registers"]]

    return run


def _probable(similarity: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("band")
        band, node, size = frame["band"].to_numpy(), frame["node"].to_numpy(), frame["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(frame["registers"]), np.uint8).reshape(-1, REGISTERS)
        left, right = [np.empty(0, int)], [np.empty(0, int)]
        for distance in range(1, SMALL_BUCKET):
            at = np.flatnonzero(band[distance:] == band[:-distance])
            if not len(at):
                break
            for part in np.array_split(at, 1 + len(at) // 5_000):
                other = part + distance
                part_of = may_reach(registers[part], registers[other], size[part], size[other], similarity)
                left.append(part[part_of])
                right.append(other[part_of])
        root = _spread(node, np.concatenate(left), np.concatenate(right))
        return pd.DataFrame({"a": node, "b": root})[node != root].drop_duplicates()

    return run


def _compared(words: int, percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        shingler, out = Shingler(words), []
        for _, own in frame.groupby("cell", sort=False):
            sets = [shingler(t) for t in own["text"]]
            # Another text may stand under the same id; only that of the class counts.
            true = [i for i, (s, c) in enumerate(zip(sets, own["class"])) if hashlib.md5(s.tobytes()).digest() == bytes(c)]
            own, sets = own.iloc[true], [sets[i] for i in true]
            if len(own) < 2:
                continue
            common = common_sizes(sets).astype(np.int64)
            sizes = np.array([len(s) for s in sets])
            near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            node = own["node"].to_numpy()
            root = _spread(node, *np.nonzero(near))
            out.append(pd.DataFrame({"a": node, "b": root})[node != root])
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return run


def components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 80,
               recall: float = 0.9995) -> DataFrame:
    """One row per row of ``documents``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets have ``percent`` of their union in
    common.  ``component_id`` is the smallest id reachable over links, the own
    one included; ``kept`` marks the document that bears it.  Words are
    separated by ASCII white space and compared with A-Z in lower case; a text
    of fewer words is one shingle.  NULL, empty and white-space texts have no
    shingles and no links.  Repeated rows are copies of each other; different
    texts under one id are judged each on its own.  A row without an id is
    linked to equal sets only.  Ids must be whole numbers.
    """
    similarity = percent / 100
    texts = text_batches(documents).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(texts.mapInPandas(_sketched(words), "id long, n_shingles long, class binary, registers binary"), "sketches")
    classes = stored(sketched.where("class is not null").groupBy("class")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
                          F.first("registers").alias("registers"))
                     .withColumn("node", F.monotonically_increasing_id()), "sketch-classes")

    bands, rows = bands_for(similarity, recall)
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda b: F.xxhash64(b, F.substring(F.col("registers"), b * rows + 1, F.lit(rows))))
    met = classes.select("node", F.explode(keys).alias("band"))
    buckets = met.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1")
    met = stored(met.join(buckets, "band"), "met")
    n_small = met.where(F.col("size") <= SMALL_BUCKET).count()
    task = F.pmod(F.xxhash64("band"), F.lit(1 + n_small // ROWS_PER_TASK))
    probable = (met.where(F.col("size") <= SMALL_BUCKET).select("node", "band")
                .join(classes.select("node", "n_shingles", "registers"), "node")
                .groupBy(task.alias("task")).applyInPandas(_probable(similarity), "a long, b long"))
    crowded = met.where(F.col("size") > SMALL_BUCKET).select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = smallest_reachable(probable.union(crowded), "sketch-groups")
    members = stored(groups.join(groups.groupBy("root").agg(F.count("*").alias("size")), "root")
                     .join(classes.select("node", "id", "class"), "node"), "sketch-members")

    n_members = members.count()
    located = possible_members(texts, members, n_members).join(members, "id")
    tasks = 1 + n_members // (2 * BLOCK)
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    # The first document of a group stands in every part of it.
    part = F.when(F.col("node") == F.col("root"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), parts).cast("int")))
    compare = _compared(words, percent)
    dealt = (located.withColumn("part", F.explode(part)).withColumn("cell", F.xxhash64("root", "part"))
             .select("cell", "node", "class", "text",
                     F.when(parts > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(tasks))).alias("task")))
    links = stored(dealt.groupBy("task").applyInPandas(compare, "a long, b long"), "sketch-links")
    linked = smallest_reachable(links, "sketch-linked")

    large = (members.where(F.col("size") > BLOCK).select("node", F.col("root").alias("group"), "size")
             .join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")))
    main = (large.groupBy("group", "root").agg(F.count("*").alias("n")).groupBy("group")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), F.max("n").alias("joined"))
            .where("joined < size").withColumn("apart", F.col("size") - F.col("joined")))
    apart = stored(large.drop("size").join(main, "group").select("node", "group", "size", "apart", (F.col("root") != F.col("main")).alias("left")),
                   "sketch-apart")
    if not apart.isEmpty():
        across, down = F.ceil(F.col("apart") / BLOCK).cast("int"), F.ceil(F.col("size") / BLOCK).cast("int")
        own = lambda blocks: F.pmod(F.xxhash64("node"), blocks).cast("int")
        each = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
        cells = (apart.where("left").withColumn("x", own(across)).withColumn("y", each(down))
                 .union(apart.withColumn("x", each(across)).withColumn("y", own(down)))
                 .select("node", F.xxhash64("group", "x", "y").alias("cell")).distinct())
        more = (located.select("node", "class", "text").join(cells, "node").withColumn("task", F.col("cell"))
                .groupBy("task").applyInPandas(compare, "a long, b long"))
        linked = smallest_reachable(links.union(more), "sketch-linked")

    named = linked.join(classes.select("node", "id"), "node")
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    per_class = (classes.select("node", "class", "id", "copies")
                 .join(named.join(smallest, "root").select("node", "component"), "node", "left")
                 .where("copies > 1 or component is not null")
                 .select("class", F.coalesce("component", "id").alias("component")))
    return (sketched.select("id", "n_shingles", "class").join(per_class, "class", "left")
            .withColumn("component_id", F.coalesce("component", "id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
