"""Hard negatives for contrastive training, found on lists that similar anchors share.

Every anchor has positives, its best other rows of the same label.  For each
positive the best rows of other labels are wanted whose score lies within a
given share of the positive's: close enough to be hard, far enough not to be
mislabelled.

Anchors are clustered by direction.  The angles from a cluster's centre to a
candidate and to the cluster's farthest anchor bound the candidate's score
with any of its anchors, per unit of length.  Candidates are sorted by that
bound once for the cluster, and every anchor walks down the list until no
later candidate can matter.  Candidates are dealt into blocks; what the blocks
find is merged.  Clusters only change how far anchors walk, never the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.llm.frames import stored
from pixaudit.llm.maxscore import quantised

SAMPLE = 4_000  # anchors that the cluster centres are fitted on
CLUSTERS = 500  # at most
ANCHORS_PER_CELL = 1_000
CANDIDATE_BLOCK = 16_000
STRIDE = 512


def centres(sample: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Unit vectors that ``sample`` clusters around, by spherical k-means from evenly spaced starts."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1), 1e-300)[:, None]
    found = unit[np.linspace(0, len(unit) - 1, k).astype(int)]
    for _ in range(steps):
        own = (unit @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, own, unit)
        length = np.linalg.norm(sums, axis=1)[:, None]
        found = np.where(length > 0, sums / np.maximum(length, 1e-300), found)
    return found


def dense(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, filled with zeros; whole numbers of any size stay exact."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class SharedLists:
    """The candidates of one block in the order of their bound for one cluster of anchors."""

    def __init__(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, candidates: np.ndarray):
        lengths, self.lengths = np.linalg.norm(candidates, axis=1), np.linalg.norm(anchors, axis=1)
        unit = anchors / np.maximum(self.lengths, 1e-300)[:, None]
        centre = unit.sum(0)
        centre = centre / max(np.linalg.norm(centre), 1e-300)
        spread = np.arccos(np.clip((unit @ centre).min(), -1, 1))
        angle = np.arccos(np.clip(candidates @ centre / np.maximum(lengths, 1e-300), -1, 1))
        bound = lengths * (np.cos(np.maximum(angle - spread, 0)) + 1e-6)  # the last term covers rounding
        order = np.argsort(-bound, kind="stable")
        self.ids, self.labels, self.vectors, self.bound = ids[order], labels[order], candidates[order], bound[order]
        self._of_label: dict = {}

    def walk(self, anchor: int, vector: np.ndarray, label: int, same: bool):
        """Rounds of (ids, scores, the most that any later candidate can score) for candidates of the same or of other labels."""
        if (label, same) not in self._of_label:
            at = np.flatnonzero((self.labels == label) == same)
            self._of_label[label, same] = (self.ids[at], self.vectors[at], self.bound[at])
        ids, vectors, bound = self._of_label[label, same]
        at, stride = 0, STRIDE
        while at < len(ids):
            end = at + stride
            yield ids[at:end], vectors[at:end] @ vector, self.lengths[anchor] * bound[end] if end < len(ids) else -np.inf
            at, stride = end, 2 * stride


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, ties by smaller id."""
    if len(scores) > 4 * k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _lists(own: pd.DataFrame, others: pd.DataFrame) -> tuple[SharedLists, np.ndarray]:
    width = max(map(len, [*own["v"], *others["v"]]))
    anchors, candidates = dense(own["v"], width), dense(others["v"], width)
    if width and np.abs(anchors).max() * np.abs(candidates).max() * width >= 2 ** 53:
        raise ValueError("scores of 2^53 and more are not exact; use a smaller scale")
    return SharedLists(anchors, others["id"].to_numpy(), others["label"].to_numpy(), candidates), anchors


def _positives(k: int):
    def run(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(others):
            lists, vectors = _lists(own, others)
            for i, (anchor, label) in enumerate(zip(own["id"], own["label"])):
                ids, scores = np.empty(0, np.int64), np.empty(0)
                for more, their, limit in lists.walk(i, vectors[i], label, same=True):
                    other = more != anchor
                    ids, scores = best(np.concatenate([ids, more[other]]), np.concatenate([scores, their[other]]), k)
                    if len(scores) == k and limit < scores[-1]:
                        break
                out += [(anchor, c, int(s)) for c, s in zip(ids, scores)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"]).astype("int64")

    return run


def _negatives(k: int, low: int, high: int):
    def run(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(others):
            lists, vectors = _lists(own, others)
            for i, (anchor, label, positives) in enumerate(zip(own["id"], own["label"], own["positives"])):
                wanted = [(p["positive_id"], p["positive_score"]) for p in positives]
                found = {p: (np.empty(0, np.int64), np.empty(0)) for p, _ in wanted}
                for ids, scores, limit in lists.walk(i, vectors[i], label, same=False):
                    open_ends = False
                    for p, score in wanted:
                        fits = (100 * scores >= low * score) & (100 * scores <= high * score)
                        known = found[p]
                        if fits.any():
                            known = found[p] = best(np.concatenate([known[0], ids[fits]]), np.concatenate([known[1], scores[fits]]), k)
                        least = low * score / 100 if len(known[1]) < k else known[1][-1]
                        open_ends |= score >= 0 and limit >= least
                    if not open_ends:
                        break
                out += [(anchor, p, int(score), c, int(s)) for p, score in wanted for c, s in zip(*found[p])]
        columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(out, columns=columns).astype("int64")

    return run


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    The score is the inner product of the vectors' components, each
    floor(``scale`` * x).  An anchor's positives are its ``positives`` best
    other rows of its label.  A negative of another label fits a positive if
    its score is ``low`` to ``high`` percent of the positive's; the best
    ``negatives`` are returned.  Ties go to the smaller id; a positive with a
    score below 0 has no negatives.

    Rows without an id, a label or a vector, or with a missing, NaN or infinite
    component take no part.  Shorter vectors count as filled with zeros.  Of
    several rows with one id, the one with the smallest label, then the
    smallest vector counts.  Other columns are ignored.
    """
    v = quantised(F.col(vector_col), scale)
    row = F.struct(F.col(label_col).cast("long").alias("label"), v.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), row.alias("row"))
            .where("id is not null and row.label is not null and row.v is not null")
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()

    anchors, cells = rows.where("anchor"), 1
    cell = F.lit(0)
    if n_anchors > ANCHORS_PER_CELL:
        sample = pd.Series([r.v for r in anchors.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()])
        width = sample.map(len).max()
        found = centres(dense(sample, width), min(CLUSTERS, 1 + n_anchors // ANCHORS_PER_CELL, len(sample)))

        @F.pandas_udf("int")
        def nearest(v: pd.Series) -> pd.Series:
            return pd.Series((dense(v.map(lambda x: x[:width]), width) @ found.T).argmax(1))

        anchors = anchors.withColumn("cluster", nearest("v"))
        sizes = dict(anchors.groupBy("cluster").count().collect())  # one row per cluster
        parts = [1 + sizes.get(c, 0) // ANCHORS_PER_CELL for c in range(len(found))]
        first = [sum(parts[:c]) for c in range(len(found))]
        cells = sum(parts)
        at = lambda values: F.element_at(F.lit(values), F.col("cluster") + 1)
        cell = (at(first) + F.pmod(F.xxhash64("id", F.lit(1)), at(parts))).cast("int")
    blocks = 1 + n // CANDIDATE_BLOCK
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    anchors = stored(anchors.withColumn("cell", cell).select("id", "label", "v", "cell"), "anchors")
    candidates = (rows.select("id", "label", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
                  .withColumn("cell", each(cells)))

    def searched(own: DataFrame, search, schema: str) -> DataFrame:
        return (own.withColumn("block", each(blocks)).groupBy("cell", "block").cogroup(candidates.groupBy("cell", "block"))
                .applyInPandas(search, schema))

    def ranked(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = ranked(searched(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long"),
                  ["anchor_id"], "positive", positives)
    near = stored(near.groupBy(F.col("anchor_id").alias("id"))
                  .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    hard = searched(anchors.join(near, "id"), _negatives(negatives, low, high),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (ranked(hard, ["anchor_id", "positive_id"], "negative", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
