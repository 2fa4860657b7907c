"""Near-duplicate image pairs found with locality-sensitive hashing.

A pair of equally sized single-channel uint8 images is *near* when the mean
absolute difference of its pixels is at most ``d`` while the bytes differ.
Candidates come from hashing, and every reported pair is verified exactly, so
there are no false pairs; recall is high but not guaranteed.

* Work is done once per distinct content (pixel hash), so byte-identical
  copies never produce candidate pairs; pairs are expanded to records last.
* Descriptor: the image's pixels, or the means of a 28 x 28 grid of blocks where
  it is larger, with the image mean subtracted, which makes the descriptor blind
  to intensity shifts.  Single pixels tell a near copy from another scan of the
  same view, whose noise differs; coarse blocks do not.
* Hash (E2LSH): ``floor((a . v + b) / W)`` for Gaussian ``a``; ``K`` such
  values form one key (AND) and ``L`` tables are tried (OR).  The defaults find
  97 % of the near pairs of scans and leave about one candidate per image.
* Local edits (a marker painted over, a patch changed) move the descriptor too
  far.  Nine overlapping windows of half the image's side are therefore left
  out in turn and the exact pixels around each are hashed: images that differ
  inside one window only share that key.  Flat images do not pile up on it
  unless they are equal around the window.
* Larger edits, up to about three quarters of the image's side, leave one
  horizontal and one vertical edge of the image as they were.  The exact pixels
  of each such pair of edges are hashed too.  Scans often share dark edges, so
  these keys are split by how much brighter one half of the image is than the
  other: like the mean, that differs by at most ``d`` within a near pair.
* Band on brightness: a mean absolute difference of at most ``d`` bounds the
  difference of the image means by ``d``, so the keys of edges also hold a mean
  cell of width ``2d``, the image's own or the neighbouring one that is nearer.
* The descriptor alone would make candidates of any two nearly blank images.
  Each table's key therefore also holds a cell of the mean, with borders of its
  own, so that a near pair split in one table meets in the others.
* Keys are stored once.  Only pairs of a key and
  an image's id are shuffled to find candidates, and only images that are in a
  candidate pair are fetched to verify it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixaudit.session import run_dir

GRID = 28
PROJECTIONS = 24
TABLES = 40
WIDTH = 600.0
BATCH = 1_000  # images hashed at once


def block_descriptors(imgs: np.ndarray, grid: int) -> tuple[np.ndarray, np.ndarray]:
    """Image means and mean-centred block means of a stack of (n, h, w) images."""
    starts = [np.linspace(0, side, min(grid, side), endpoint=False).astype(int) for side in imgs.shape[1:]]
    sizes = np.outer(*[np.diff(at, append=side) for at, side in zip(starts, imgs.shape[1:])])
    blocks = np.add.reduceat(np.add.reduceat(imgs, starts[0], axis=1), starts[1], axis=2) / sizes
    means = imgs.mean(axis=(1, 2))
    return means, blocks.reshape(len(imgs), -1) - means[:, None]


def surroundings(imgs: np.ndarray) -> np.ndarray:
    """Per (n, h, w) image, hashes of the pixels around each of nine overlapping windows."""
    ys, xs = ([side * i // 4 for i in range(5)] for side in imgs.shape[1:])
    out = np.empty((len(imgs), 9), np.int64)
    for k in range(9):
        rest, (i, j) = imgs.copy(), divmod(k, 3)
        rest[:, ys[i]:ys[i + 2], xs[j]:xs[j + 2]] = 0
        out[:, k] = [int.from_bytes(hashlib.blake2b(r.tobytes(), digest_size=8, salt=bytes([k])).digest(), "little", signed=True)
                     for r in rest]
    return out


def edge_keys(imgs: np.ndarray, band: float) -> tuple[np.ndarray, np.ndarray]:
    """Per (n, h, w) image, a key for each corner's two edges, and the keys that its near copies may have there.

    ``band`` is at least twice the largest mean absolute difference of a near pair.
    """
    n, h, w = imgs.shape
    total = lambda x: x.sum(axis=(1, 2), dtype=np.int64)
    halves = np.stack([total(imgs[:, :h // 2]) - total(imgs[:, h // 2:]), total(imgs[:, :, :w // 2]) - total(imgs[:, :, w // 2:])], axis=1)
    place = halves / (h * w) / band
    cells = np.floor(place).astype(np.int64)
    nearer = np.where(place - cells < 0.5, -1, 1)  # the neighbouring cell that a near copy can be in
    high, wide = max(1, h // 9), max(1, w // 9)
    own, near = [], []
    for k in range(4):
        turned = imgs[:, ::1 - 2 * (k // 2), ::1 - 2 * (k % 2)]
        edges = np.hstack([turned[:, :high].reshape(n, -1), turned[:, high:, :wide].reshape(n, -1)])
        hashes = np.array([int.from_bytes(hashlib.blake2b(e.tobytes(), digest_size=8, salt=bytes([16 + k])).digest(), "little")
                           for e in edges], np.uint64)
        for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
            cell = (cells + nearer * [i, j]).astype(np.uint64)
            near.append(hashes + cell[:, 0] * np.uint64(0x9E3779B97F4A7C15) + cell[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F))
        own.append(near[-4])
    return np.stack(own, axis=1).view(np.int64), np.stack(near, axis=1).view(np.int64)


def _signature_udf(grid: int, projections: int, tables: int, width: float, seed: int, band: float):
    rng = np.random.default_rng(seed)
    dims = grid * grid
    planes = rng.normal(size=(dims, tables * projections))
    offsets = rng.uniform(0, width, size=tables * projections)
    mix = rng.integers(1, 2 ** 61, size=projections, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    borders = rng.uniform(0, 2 * band, size=tables)

    def hashes(imgs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys that both sides of a pair share, an image's own edge keys, and those of its near copies."""
        around, (own, near) = surroundings(imgs), edge_keys(imgs, band)
        m, v = block_descriptors(imgs.astype(np.float64), grid)
        cells = np.floor((v @ planes[:v.shape[1]] + offsets) / width).astype(np.int64)
        cells = cells.reshape(len(imgs), tables, projections).astype(np.uint64)
        shade = np.floor((m[:, None] + borders) / (2 * band)).astype(np.uint64)
        level = np.floor(m / band).astype(np.int64)
        nearer = level + np.where(m / band - level < 0.5, -1, 1)
        with np.errstate(over="ignore"):
            folded = ((cells * mix).sum(axis=2) + shade * np.uint64(0x9E3779B97F4A7C15)) ^ (np.arange(tables, dtype=np.uint64) << np.uint64(56))
            size = np.array([imgs.shape[1] * 2_654_435_761 + imgs.shape[2] * 40_503], np.uint64).view(np.int64)
            lit = lambda keys, at: keys + (at * 7_046_029_254_386_353_131)[:, None]
            return (np.hstack([folded.view(np.int64), around]) + size, lit(own, level) + size,
                    np.hstack([lit(near, level), lit(near, nearer)]) + size)

    longs = T.ArrayType(T.LongType())

    @F.pandas_udf(T.StructType([T.StructField("shared", longs), T.StructField("own", longs), T.StructField("near", longs)]))
    def signature(raw: pd.Series, height: pd.Series, width_: pd.Series) -> pd.DataFrame:
        found: list = [(None, None, None)] * len(raw)
        shapes = pd.DataFrame({"h": height.to_numpy(), "w": width_.to_numpy()})
        for (h, w), idx in shapes.groupby(["h", "w"]).groups.items():
            for at in range(0, len(idx), BATCH):
                pos = np.asarray(idx[at:at + BATCH])
                imgs = np.frombuffer(b"".join(bytes(raw.iloc[p]) for p in pos), dtype=np.uint8).reshape(len(pos), int(h), int(w))
                for p, *keys in zip(pos, *hashes(imgs)):
                    found[p] = keys
        return pd.DataFrame(found, columns=["shared", "own", "near"])

    return signature


@F.pandas_udf(T.DoubleType())
def mean_abs_diff(a: pd.Series, b: pd.Series) -> pd.Series:
    """Mean absolute difference of two equally long uint8 blobs (NULL when lengths differ)."""
    a, b = a.reset_index(drop=True), b.reset_index(drop=True)
    out = np.full(len(a), np.nan)
    lengths = pd.DataFrame({"la": a.map(len), "lb": b.map(len)})
    for (la, lb), idx in lengths.groupby(["la", "lb"]).groups.items():
        if la != lb or la == 0:
            continue
        pos = np.asarray(idx)
        u = np.frombuffer(b"".join(bytes(a[p]) for p in pos), dtype=np.uint8).reshape(len(pos), la)
        v = np.frombuffer(b"".join(bytes(b[p]) for p in pos), dtype=np.uint8).reshape(len(pos), la)
        out[pos] = np.abs(u.astype(np.int16) - v.astype(np.int16)).mean(axis=1)
    return pd.Series(out)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once and read from there."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def near_duplicate_pairs(meta: DataFrame, records: DataFrame, d: float = 4.0, grid: int = GRID,
                         projections: int = PROJECTIONS, tables: int = TABLES, width: float = WIDTH,
                         seed: int = 7) -> DataFrame:
    """Pairs of records whose images differ by a mean absolute difference of at most ``d``."""
    elig = meta.where((F.col("dtype") == "uint8") & (F.col("channels") == 1)).select(
        "record_id", "pixel_sha1", "height", "width")
    contents = elig.groupBy("pixel_sha1", "height", "width").agg(F.min("record_id").alias("rep"))
    signature = _signature_udf(grid, projections, tables, width, seed, 2.0 * max(d, 0.5))
    keys = records.select(F.col("record_id").alias("rep"), "raw").join(contents, "rep").dropDuplicates(["rep"]) \
        .select("rep", signature("raw", "height", "width").alias("s")).select("rep", "s.*")
    stored = _stored(keys, "image_signatures")
    # Both sides of the first join are the same rows, which are shuffled once.
    shared = [stored.select(F.col("rep").alias(side), F.explode("shared").alias("key")) for side in "ab"]
    own = stored.select(F.col("rep").alias("a"), F.explode("own").alias("key"))
    near = stored.select(F.col("rep").alias("b"), F.explode("near").alias("key"))
    found = shared[0].join(shared[1], "key").where("a < b").select("a", "b").unionByName(
        own.join(near, "key").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    cand = _stored(found.distinct(), "image_candidates")
    wanted = cand.select(F.explode(F.array("a", "b")).alias("record_id")).distinct()
    raw = _stored(records.select("record_id", "raw").join(wanted, "record_id").dropDuplicates(["record_id"]), "candidate_images")
    checked = cand.join(raw.select(F.col("record_id").alias("a"), F.col("raw").alias("raw_a")), "a") \
        .join(raw.select(F.col("record_id").alias("b"), F.col("raw").alias("raw_b")), "b") \
        .select("a", "b", mean_abs_diff("raw_a", "raw_b").alias("mean_abs_diff")).where(F.col("mean_abs_diff") <= d)
    members = elig.join(contents, ["pixel_sha1", "height", "width"]).select("rep", "record_id")
    pairs = checked.join(members.select(F.col("rep").alias("a"), F.col("record_id").alias("ra")), "a") \
        .join(members.select(F.col("rep").alias("b"), F.col("record_id").alias("rb")), "b")
    return pairs.select(F.least("ra", "rb").alias("record_id_a"), F.greatest("ra", "rb").alias("record_id_b"),
                        "mean_abs_diff")


def near_duplicate_leakage(pairs: DataFrame, meta: DataFrame) -> DataFrame:
    """Near-copy pairs whose images sit in different splits: leakage that exact hashing misses."""
    side = meta.select("record_id", "image_id", "split", "label")
    a = side.select(*[F.col(c).alias(f"{c}_a") for c in side.columns])
    b = side.select(*[F.col(c).alias(f"{c}_b") for c in side.columns])
    j = pairs.join(a, "record_id_a").join(b, "record_id_b")
    return j.where(F.col("split_a") != F.col("split_b")).select(
        "record_id_a", "image_id_a", "split_a", "label_a", "record_id_b", "image_id_b", "split_b", "label_b",
        "mean_abs_diff")


def label_noise_candidates(pairs: DataFrame, meta: DataFrame) -> DataFrame:
    """Images whose label disagrees with a strict majority of their exact and near copies.

    Exact copies are counted per hash and label (map-side combined), so a large
    group of identical images never turns into pairs; near copies come from
    ``pairs``.  Only images with labels 0 or 1 and at least one such neighbour
    are considered.
    """
    labelled = meta.where(F.col("label").isin(0, 1)).select("record_id", "image_id", "split", "label", "pixel_sha1")
    per_hash = labelled.groupBy("pixel_sha1", "label").agg(F.count("*").alias("k"))
    exact = labelled.select("record_id", "pixel_sha1", F.col("label").alias("own")) \
        .join(per_hash, "pixel_sha1") \
        .select("record_id", "label", (F.col("k") - F.when(F.col("label") == F.col("own"), 1).otherwise(0))
                .alias("n"))
    lab = labelled.select("record_id", "label")
    # Each pair both ways, from one pass: a union would search all near copies twice.
    both = pairs.select(F.inline(F.array(F.struct(F.col("record_id_a").alias("record_id"), F.col("record_id_b").alias("other")),
                                         F.struct(F.col("record_id_b").alias("record_id"), F.col("record_id_a").alias("other")))))
    near = both.join(lab.withColumnRenamed("record_id", "other"), "other") \
        .groupBy("record_id", "label").agg(F.count("*").alias("n"))
    votes = exact.unionByName(near).groupBy("record_id", "label").agg(F.sum("n").alias("n")).where("n > 0")
    tally = votes.groupBy("record_id").agg(
        F.sum("n").alias("n_neighbors"), F.max_by("label", "n").alias("top_label"), F.max("n").alias("n_top"),
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_label"))
    j = labelled.join(tally, "record_id")
    agree = F.coalesce(F.element_at("by_label", F.col("label")), F.lit(0)).cast("long")
    return j.where((F.col("top_label") != F.col("label")) & (F.col("n_top") * 2 > F.col("n_neighbors"))).select(
        "record_id", "image_id", "split", "label", F.col("top_label").alias("majority_label"),
        F.col("n_neighbors").cast("long").alias("n_neighbors"), agree.alias("n_agree"),
        F.col("n_top").cast("long").alias("n_majority"))
