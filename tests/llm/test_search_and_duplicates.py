"""Near-duplicate components, hard negatives and ranked search against brute-force versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pixaudit.llm import best_position, hard_negatives, setsketch

WORDS = [a + b for a in ("ba", "ko", "mi", "tru", "sel", "ö") for b in ("n", "lo", "rix", "da", "pe", "gum")]


def prose(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


def table(spark, texts, clash="node"):
    """Documents with a column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, `{clash}` string")


# Near-duplicate components


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected_components(texts):
    """(id, shingles, component, kept) by comparing all pairs."""
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def changed(words, at, seed):
    out = list(words)
    for i in at:
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


def near_copies():
    """A chain whose ends differ, copies with one changed word, and texts just at and below the threshold."""
    base = prose(300, 1)
    chain = [changed(base, range(0, 5 * k, 5), 0) for k in range(12)]
    copies = [changed(prose(200, 2), [k], k) for k in range(10)]
    edges = [" ".join(f"w{i}" for i in range(n)) for n in (75, 83, 93, 94, 103)]
    odd = [None, "", " \t\n", "One two", "one  TWO", "one two three", "É a b c", "é a b c", "a b c d", "A B C D "]
    return chain + copies + edges + odd + [" ".join(prose(30_000, 3)), changed(prose(30_000, 3), [7], 1)]


def test_components_match_all_pairs(spark):
    texts = near_copies()
    assert sorted(map(tuple, setsketch.components(table(spark, texts)).collect())) == expected_components(texts)


def test_components_of_groups_beyond_a_block(spark, monkeypatch):
    """Large groups take other paths: crowded buckets, parts of a group, and documents apart from the main part."""
    monkeypatch.setattr(setsketch, "BLOCK", 6)
    monkeypatch.setattr(setsketch, "SMALL_BUCKET", 5)
    base = prose(200, 4)
    texts = near_copies()[:-2] + [changed(base, range(at, at + width), 1) for width in (1, 20, 40, 60) for at in range(0, 40, 4)]
    assert sorted(map(tuple, setsketch.components(table(spark, texts)).collect())) == expected_components(texts)


def test_components_of_repeated_ids_and_missing_ids(spark):
    a, b = " ".join(prose(50, 5)), " ".join(prose(50, 6))
    rows = [(1, a), (1, a), (1, b), (2, b), (None, a), (None, "alone"), (3, a)]
    got = setsketch.components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == Counter(
        {(1, 1, True): 3, (2, 1, False): 1, (None, 1, False): 1, (None, None, True): 1, (3, 1, False): 1})


def test_components_of_an_empty_table(spark):
    got = setsketch.components(spark.createDataFrame([], "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"] and got.collect() == []


def test_sketches_of_parts_merge_to_that_of_the_whole():
    shingles = np.unique(np.random.default_rng(0).integers(0, 2 ** 63, 5_000).astype(np.uint64))
    whole = setsketch.sketch(shingles)
    assert (setsketch.merge(setsketch.sketch(shingles[:1_000]), setsketch.sketch(shingles[1_000:])) == whole).all()


@pytest.mark.parametrize("common,sizes,may", [(900, (1_000, 1_000), True), (800, (1_000, 800), True), (250, (1_000, 1_000), False),
                                              (700, (1_000, 700), False)])
def test_registers_tell_near_from_far(common, sizes, may):
    rng = np.random.default_rng(common)
    pool = rng.integers(0, 2 ** 63, sum(sizes)).astype(np.uint64)
    a, b = pool[:sizes[0]], pool[sizes[0] - common:sizes[0] - common + sizes[1]]
    sketches = [setsketch.sketch(s)[None, :] for s in (a, b)]
    assert setsketch.may_reach(*sketches, *(np.array([n]) for n in sizes), 0.8).tolist() == [may]


# Hard negatives


def expected_negatives(rows, is_anchor, positives=5, negatives=3):
    """All ranks by sorting every pair; ``rows`` holds (id, label, vector) of usable rows."""
    out = []
    whole = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    label = {i: l for i, l, _ in rows}
    for a in filter(is_anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            fits = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(fits[:negatives])]
    return sorted(out)


def vectors(n, seed=0, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    return [(i, int(rng.integers(3)), [float(x) for x in np.round(centres[i % 4] + rng.normal(size=width) * 0.4, 2)]) for i in range(n)]


@pytest.mark.parametrize("anchors_per_cell,block", [(1_000, 16_000), (12, 50)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, anchors_per_cell, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", anchors_per_cell)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    rows = vectors(300)
    rows += [(300 + i, i % 3, rows[7][2]) for i in range(20)]  # ties
    odd = [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [1.0, None] * 3), (403, 1, [float("nan")] * 6), (404, 1, [float("inf")] * 6),
           (405, 2, [0.0] * 6), (410, 1, [0.0] * 6), (415, 1, []), (None, 1, [1.0] * 6)]
    df = spark.createDataFrame([(*r, "x") for r in rows + rows[:9] + odd], "vec_id long, label int, embedding array<double>, cell string")
    usable = rows + [odd[5], odd[6], (415, 1, [0.0] * 6)]
    got = hard_negatives.mine(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(usable, lambda i: i % 5 == 0)


def test_walks_that_end_early_find_the_same(monkeypatch):
    rows = vectors(400, seed=3)
    candidates = pd.DataFrame([(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows], columns=["id", "label", "v"])
    anchors = candidates[::40]
    whole = hard_negatives._positives(5)(anchors, candidates)
    positives = whole.groupby("anchor_id")[["positive_id", "positive_score"]].apply(lambda g: g.to_dict("records"))
    asked = anchors.assign(positives=anchors["id"].map(positives))
    negatives = hard_negatives._negatives(3, 50, 95)(asked, candidates)
    monkeypatch.setattr(hard_negatives, "STRIDE", 3)
    assert hard_negatives._positives(5)(anchors, candidates).equals(whole)
    assert len(negatives) and hard_negatives._negatives(3, 50, 95)(asked, candidates).equals(negatives)


def test_hard_negatives_of_an_empty_table_and_of_one_label(spark):
    schema = "vec_id long, label int, embedding array<float>"
    for rows in ([], [(i, 1, [1.0, 0.5]) for i in range(10)]):
        assert hard_negatives.mine(spark.createDataFrame(rows, schema), F.col("vec_id") % 5 == 0).collect() == []


def test_of_rows_with_one_id_the_smallest_label_counts(spark):
    rows = [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.75]), (2, 1, [0.75]), (3, 2, [0.5])]
    got = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r.positive_id, r.negative_id) for r in got.orderBy("positive_id").collect()] == [(1, 3), (2, 3)]


# Ranked search


def term_counts(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low))


def expected_ranking(texts, items, k=10):
    """(item, rank, document, score) by scoring every document for every item."""
    counts = [term_counts(t) for t in texts]
    lengths = [c.total() for c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(w for c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in enumerate(counts):
            m = 25 + (75 * lengths[i] * n) // max(total, 1)
            scores.append((sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                               for w, times in term_counts(text).items() if w in c), i))
        best = sorted(((-s, i) for s, i in scores if s > 0))[:k]
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def searched_texts():
    rare = [" ".join(prose(20, s)) + f" rare{s % 7}" for s in range(80)]
    odd = [None, "", "  ..  ", "Ünï-cödé ÉÉ", "a_b`c{d|e}f~g", "ba\x7fn", "BAN ban Ban", "日本 \U0001f469 x", "it's", "\x85 \xa0"]
    return rare + odd + ["same text here"] * 15 + [" ".join(prose(20_000, 9))]


@pytest.mark.parametrize("per_shard,terms,cells,step", [(2_000_000, 500_000, 4_000_000, 64), (300, 20, 60, 2)])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, per_shard, terms, cells, step):
    monkeypatch.setattr(best_position, "POSTINGS_PER_SHARD", per_shard)
    monkeypatch.setattr(best_position, "TERMS_PER_BLOCK", terms)
    texts = searched_texts()
    items = [(1, "ban rare3 kolo KOLO"), (2, "same"), (3, None), (4, ""), (5, "nowhere"), (6, "日本 É cödé x"), (7, " ".join(WORDS)),
             (8, "rare1 rare2 rare2"), (9, "here text same ban")]
    df = spark.createDataFrame([(*i, 0) for i in items + items[:2] + [(None, "ban")]], "item_id long, text string, weight int")
    got = best_position.search(table(spark, texts, clash="term"), df)
    assert sorted(map(tuple, got.collect())) == expected_ranking(texts, items)


@pytest.mark.parametrize("step", [1, 3, 64])
def test_best_positions_match_full_scores(step):
    rng = np.random.default_rng(step)
    for n in (1, 5, 60):
        for _ in range(20):
            columns = [rng.permutation(n)[:rng.integers(0, n + 1)] for _ in range(4)]
            lists = [(c, np.sort(rng.integers(1, 6, len(c)))[::-1]) for c in columns]
            weights, full = rng.integers(1, 4, 4), np.zeros(n, int)
            for w, (c, u) in zip(weights, lists):
                full[c] += w * u
            ids = rng.permutation(n) + 100
            order = [i for i in np.lexsort((ids, -full)) if full[i] > 0][:3]
            found, scores = best_position.best_positions(lists, weights, n, ids, 3, step=step)
            assert found.tolist() == order and scores.tolist() == full[order].tolist()


def test_ranking_of_empty_tables_and_repeated_rows(spark):
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_position.search(docs([]), items).collect() == []
    assert best_position.search(docs([(1, "a")]), items.where("false")).collect() == []
    got = best_position.search(docs([(5, "a c"), (5, "a c"), (None, "a c"), (6, "d e")]), items).collect()
    assert [(r.rank, r.doc_id) for r in got] == [(1, 5), (2, 5)]
