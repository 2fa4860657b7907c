"""The text operators against the tokenizer libraries and brute-force versions, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixaudit.llm import (bpe, decontaminate, language_model, logistic, maxscore, near_join, quality, site_style, token_counts,
                          toxicity, url_filter)
from pixaudit.llm.frames import tokenizer_file

WORDS = [a + b for a in ("ba", "ko", "mi", "tru", "sel") for b in ("n", "lo", "rix", "da", "pe", "gum")]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, extra="ids"):
    """Documents with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")


ODD_TEXTS = [None, "", " ", "\n\n  a", "it's I'LL  \u0085 x y", "a <|endoftext|>  b<|endoftext|><|endoftext|>", "<|endoftext",
             "日本語" * 500, "x" * 3000, " " * 3000, "é \U0001f469‍\U0001f680 \U0002ed67", "same", "same", prose(2000, 1)]


def test_bpe_ids_and_text_match_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(table(spark, ODD_TEXTS), path), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        ids = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoding_gives_freed_memory_back():
    """A worker that is kept for later tasks does not keep what earlier ones have used."""
    code = """
import re
from pixaudit.llm import bpe
from pixaudit.llm.frames import tokenizer_file

def held():
    return int(re.search(r"VmRSS:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

encode = bpe._encoder(bpe.load_vocabulary(tokenizer_file("byte_bpe_50k.json")), "words")
earlier = [bytes(1_000) for _ in range(200_000)]
last = earlier.pop()  # stands after the others, so that they do not go back by themselves
del earlier
before = held()
list(encode(iter([])))
print(before - held())
"""
    freed = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, timeout=120,
                           env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    assert float(freed) > 80


def test_bpe_decodes_cut_characters_as_the_library_does(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = library.encode("日本").ids[:-1]
    rows = spark.createDataFrame([(bytearray(np.array(ids, "<u4").tobytes()),), (None,)], "ids binary")
    assert [r.decoded for r in bpe.decode(rows, path).collect()] == [library.decode(ids), ""]


@pytest.mark.parametrize("chunk,overlap", [(50_000, 256), (100, 4)])
def test_token_counts_match_the_library_however_long_texts_are_cut(spark, chunk, overlap):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    df = token_counts.count_tokens(table(spark, ODD_TEXTS), tokenizer_file("piece_bpe_32k.model"), chunk_chars=chunk,
                                   overlap_chars=overlap)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in df.collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("chunk,overlap", [(50_000, 256), (100, 4)])
def test_token_counts_of_long_texts_outside_the_vocabulary(spark, chunk, overlap):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["ሀለሐመሠ" * 12_000, "ሀለ ሐመሠ " * 9_000, "日𠮷龘語" * 15_000, "\U0001f9ff\U0001fae0 a" * 15_000]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(spark, texts), path, chunk_chars=chunk, overlap_chars=overlap).collect()}
    assert got == {i: len(library.encode(t)) for i, t in enumerate(texts)}


def test_quality_separates_held_out_documents(spark):
    good = [prose(40 + i, i) + "." for i in range(60)]
    bad = [t.replace(" ", " ### ") for t in good[:20]]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(80) if i % 4] + [(1, None), (999, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(quality.train(docs, labels), F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == (i < 60) for i in range(80))
    assert scores[80] == scores[81] and 0 <= scores[80] <= 1
    unlabelled = quality.train(docs, labels.where("false"))
    assert {r.s for r in docs.select(quality.score(unlabelled, F.col("text")).alias("s")).collect()} == {0.5}


def test_quality_learns_from_every_pair_of_good_and_bad_documents(spark):
    rng = np.random.default_rng(2)  # features made up for the test
    good = rng.random(400) < 0.9
    x = rng.normal(size=(400, 3)) + np.outer(good, [1.0, 0.5, 0.0])
    rows = spark.createDataFrame([(bool(g), bytearray(v.tobytes())) for g, v in zip(good, x)], "good boolean, features binary")
    model = quality.fit_pairs(rows)
    z = (x - x.mean(0)) / x.std(0)
    pairs = (z[good][:, None] - z[~good]).reshape(-1, 3)
    assert np.allclose(model.weights, logistic.fit(pairs, np.ones(len(pairs))), atol=5e-3)
    assert (z @ model.weights < model.threshold).sum() == (~good).sum()


def test_toxicity_chain_finds_insults_and_their_inflected_forms(spark):
    # The insults are invented words.
    texts = [prose(50, i) + (f" zorgo{WORDS[i % 30]} blarp" if i % 5 == 0 else "") for i in range(200)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.predict(model, F.col("text")).alias("p")).collect()}
    assert all((got[i].toxic >= 0.5) == (i % 5 == 0) for i in range(200)) and got[200].toxic < 0.5
    none = toxicity.train(docs, labels.where("false"))
    assert docs.select(toxicity.predict(none, F.col("text"))["toxic"].alias("p")).distinct().collect()[0].p == 0


def test_url_parts_rules_and_marked_hosts(spark):
    rules = {"com/": "allow", "shop.com/en/": "block", "net/es/": "block"}
    urls = ["HTTP://Www.Shop.COM/en/1?x#y", "http://shop.com/EN/1", "http://a.net/es/", "http://a.net/fr", "http://luckycasino.org/a",
            "http://lucky.org/a", "http://xcom/en/", "http://a.com", None, "no scheme", "://b.net/es/é?", "http://ü.Ä.net#/es/"]
    urls += [f"http://day{i}.org/a" for i in range(20)] + [f"http://day{i}casino.org/a" for i in range(6)]
    pages = spark.createDataFrame([(i, u, "<p>lucky day</p>" * 20) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got[0] == ("www.shop.com", "/en/1", "shop.com/en/", "block")
    assert got[1] == ("shop.com", "/EN/1", "com/", "allow")
    assert got[2][2:] == ("net/es/", "block") and got[3][2:] == (None, "allow")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6][2] is None and got[7] == ("a.com", "", None, "allow")
    assert got[8] == got[9] == ("", "", None, "allow")
    assert got[10][:3] == ("b.net", "/es/é", "net/es/") and got[11][:2] == ("ü.Ä.net", "")
    assert url_filter.judge(pages.where("false"), rules).count() == 0


def test_host_names_are_split_into_their_likeliest_words():
    assert url_filter.segment("luckyday", {"lucky": 5, "day": 9, "luck": 1, "yday": 1}, 100) == ["lucky", "day"]
    assert url_filter.segment("bigcasino", {"big": 3}, 100) == ["big", "casino"]


def test_top_k_matches_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 8 + [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [0.5, 0.5], []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = [tuple(r) for r in maxscore.top_k(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    usable = {i: np.floor(256 * np.resize(np.array([*v, *[0] * 8], np.float32).astype(float), 8)).astype(int)
              for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert got == want


@pytest.mark.parametrize("read_at_once", [3, 1_000])
def test_search_with_repeated_ids(spark, monkeypatch, read_at_once):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in rng.integers(-4, 5, 6)]) for i in rng.integers(0, 30, 80)]
    rows += rows[:20] + [(0, [1.0] * 6), (0, [2.0] * 6)]
    monkeypatch.setattr(maxscore, "READ_AT_ONCE", read_at_once)
    found = maxscore.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, scale=1)
    distinct = sorted({(i, tuple(v)) for i, v in rows})
    want = []
    for q in (r for r in distinct if r[0] % 5 == 0):
        best = sorted((-int(np.dot(q[1], r[1])), r[0]) for r in distinct if r != q)[:5]
        want += [(q[0], n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_likelihood_base_counts_and_held_out_gain(spark):
    texts = [prose(60, i % 39) for i in range(120)] + [None, "", "Ko KO\x1cko\tné", "neverseen neverseen"]
    docs, train = table(spark, texts), F.col("doc_id") % 10 != 0
    rows = {r.doc_id: r for r in language_model.score(docs, train).collect()}
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*(t or "").translate(ascii_lower).replace("\t", " ").split(" "), None] if t else [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(words), sum(counts[w] > 0 for w in words), n, i % 10 == 0)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    assert sum(rows[i].score - rows[i].base_score for i in range(0, 120, 10)) > 0
    assert language_model.score(docs.where("false"), train).count() == 0


def test_mixture_weights_are_fitted_on_all_training_words(spark, monkeypatch):
    tallied = []
    fit = language_model.mixture_weights
    monkeypatch.setattr(language_model, "mixture_weights", lambda tally, *args: tallied.append(tally["n"].sum()) or fit(tally, *args))
    docs = spark.range(0, 170, 1, 170).select(F.col("id").alias("doc_id"), F.lit("ba ko mi").alias("text"))  # a block each
    assert language_model.score(docs, F.lit(True)).first().train_tokens == tallied[0] == 4 * 170


def test_mixture_weights_are_shares():
    import pandas as pd

    tally = pd.DataFrame({"context": [3, 3, 0], "bigram": [-10, 1, 1], "unigram": [-60, -60, -60], "n": [90, 10, 5]})
    weights = language_model.mixture_weights(tally, 1e-4)
    assert weights.sum(1) == pytest.approx(1) and weights[3, 0] > 0.7 and weights[0, 0] == 0


def test_leaks_are_found_whole_and_reordered(spark):
    items = [prose(30, 100 + i) for i in range(5)] + ["too short", None]
    halves = items[1].split()
    texts = [prose(50, 1) + " " + items[0].upper() + "! " + prose(9, 2), " ".join([*halves[15:], "gap", *halves[:15]]),
             " ".join(items[2].split()[:10]) + " " + prose(30, 3), prose(300, 4), None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.add_leaks(table(spark, texts, "leaks_"), benchmark)
    got = {r.doc_id: {x.item_id: x.coverage for x in r.leaks} for r in found.collect()}
    assert got[0] == {0: 1.0} and got[1] == {1: 1.0}
    assert not any(got[i] for i in range(2, 7))
    assert all(not r.leaks for r in decontaminate.add_leaks(table(spark, texts), benchmark.where("false")).collect())


def plainly_tiled(item, document):
    """Words of the item covered when the longest common run of unmarked words is marked until none of five is left."""
    item, document, covered = list(item), list(document), 0
    while True:
        best = (0, 0, 0)
        for p in range(len(item)):
            for q in range(len(document)):
                n = 0
                while p + n < len(item) and q + n < len(document) and item[p + n] == document[q + n] is not None:
                    n += 1
                best = max(best, (n, -p, -q))
        n, p, q = best[0], -best[1], -best[2]
        if n < decontaminate.SEED:
            return covered
        item[p:p + n] = document[q:q + n] = [None] * n
        covered += n


def tiled(item, document):
    windows = decontaminate.window_hashes(" ".join(document))
    own = decontaminate.window_hashes(" ".join(item))
    at = np.flatnonzero(np.isin(windows, own))
    return decontaminate.tile(own, windows[at], at)


def test_tiles_do_not_overlap():
    item = [str(i) for i in range(20)]
    assert tiled(item, item[:12] + item[8:]) == 20


@pytest.mark.parametrize("words", [1, 2, 3, 30])
def test_tiling_equals_a_plain_version(words):
    rng = random.Random(words)
    for _ in range(40):
        item = [rng.choice(WORDS[:words]) for _ in range(rng.randint(5, 25))]
        document = []
        for _ in range(4):
            at = rng.randrange(len(item))
            document += item[at:at + rng.randint(3, 15)] + [rng.choice(WORDS[:words]) for _ in range(rng.randint(0, 7))]
        assert tiled(item, document) == plainly_tiled(item, document)


def test_tiling_of_one_word_repeated_takes_little_memory():
    tracemalloc.start()
    assert tiled(["ha"] * 200, ["ha"] * 20_000) == 200
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000


def test_repeated_documents_and_items_leak_alike(spark):
    item = prose(30, 7)
    benchmark = spark.createDataFrame([(1, item), (1, item), (None, item), (2, None), (3, "")], "item_id long, text string")
    documents = spark.createDataFrame([(1, item, 5), (1, item, 5), (None, "x " + item, 6), (2, None, 7)], "doc_id long, text string, LEAKS int")
    rows = decontaminate.add_leaks(documents, benchmark).collect()
    assert sorted((str(r.doc_id), [tuple(x) for x in r.leaks]) for r in rows) == [
        ("1", [(None, 1.0), (1, 1.0)]), ("1", [(None, 1.0), (1, 1.0)]), ("2", []), ("None", [(None, 1.0), (1, 1.0)])]
    assert decontaminate.add_leaks(documents.where("false"), benchmark).count() == 0


def test_main_text_without_furniture(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Menu</ul></nav>
    <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One <b>bold</b>
      word&nbsp;here.<p>Two<br>lines<!-- no --><form><p>mail</p></form><div id="comments"><p>First!</p></div></article><footer>F</footer>"""
    plain = '<div class="top">Site name</div><div class="text"><p>Story {}</p></div>'
    rows = [(0, "http://a/1", page), (1, None, None), (2, "x", ""), (3, "http://a/2", "just text <")]
    rows += [(10 + i, f"http://b/{i}", plain.format(i)) for i in range(8)]
    got = {r.page_id: (r.text, r.n_chars) for r in site_style.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & line\nOne bold word here.\nTwo lines"
    assert got[0] == (text, len(text)) and got[1] == got[2] == ("", 0) and got[3][0] == "just text <"
    assert [got[10 + i][0] for i in range(8)] == [f"Story {i}" for i in range(8)]  # the repeated site name is template


@pytest.mark.parametrize("page,text", [
    ('<div class="page no-sidebar"><article><p>One</p></article></div>', "One"),
    ('<article><div class="entry-header"><h1>Head</h1></div><p>One</p></article>', "Head\nOne"),
    ("<p title=it's>One</p><p>Two don't</p><p>Three</p>", "One\nTwo don't\nThree"),
    ('<p class="a"">One</p>', "One"),
    ('<article><p>One</p></article><div class="comments"><article><p>Reader</p></article></div>', "One"),
    ('<p title="a > b" id=x>One</p><a href=/x?a="b>Two</a><p id="y">Three</p>', "One\nTwo\nThree"),
])
def test_main_text_of_unusual_markup(page, text):
    assert site_style.main_text(page) == text


def test_long_words_in_host_names():
    long = "donaudampfschifffahrtsgesellschaft"
    assert url_filter.segment("die" + long, {long: 50, "die": 90}, 1_000) == ["die", long]


def test_copies_of_a_page_do_not_make_articles_template(spark):
    page = '<html><body><div class="top">Site name</div><div class="text"><p>{}</p></div></body></html>'
    urls = ["http://copies/{}", "http://mostly/{}", None, "no-host/{}"]  # sites made up for the test
    rows = [(100 * k + i, url and url.format(i), page.format("Same story" if k == 0 or i < 90 else f"Story {i}"))
            for k, url in enumerate(urls) for i in range(100)]
    got = {r.page_id: r.text for r in site_style.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(100)} == {"Site name\nSame story"}
    assert [got[100 + i] for i in range(88, 100)] == ["Same story"] * 2 + [f"Story {i}" for i in range(90, 100)]
    assert all(got[100 * k + 95] == "Site name\nStory 95" for k in (2, 3))


def jaccard_links(texts):
    grams = []
    for t in texts:
        w = (t or "").lower().split()
        grams.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return {(i, j) for i, a in enumerate(grams) for j, b in enumerate(grams)
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_join, "BLOCK", 20)  # so that one group takes several blocks
    rng = random.Random(9)
    texts = [None, "", "  ", "one two", "One two", *(prose(120, i) for i in range(20))]
    for _ in range(70):  # near copies of one text, some exact
        words = prose(120, 0).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = rng.choice(WORDS)
        texts.append(" ".join(words))
    links = jaccard_links(texts)
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_join.join(table(spark, texts)).collect()}
    assert got == {i: (root[i], sum(a == i for a, _ in links)) for i in range(len(texts))}
    assert near_join.join(table(spark, texts).where("false")).count() == 0


def test_id_filter_keeps_all_members_and_few_others(spark, monkeypatch):
    rows = spark.range(-5_000, 15_000).withColumn("text", F.lit("x"))
    members = rows.where("id % 20 = 0").select("id")
    kept = {r.id for r in near_join.possible_members(rows, members, 1_000).collect()}
    assert set(range(-5_000, 15_000, 20)) <= kept and len(kept) < 2_000
    monkeypatch.setattr(near_join, "FILTER_BITS", 64)  # far too small: nothing may be lost
    assert {r.id for r in near_join.possible_members(rows, members, 1_000).collect()} >= set(range(-5_000, 15_000, 20))
    assert near_join.possible_members(rows, members.where("false"), 0).count() == 0


def test_bands_reach_the_wanted_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = near_join.bands_for(threshold, 0.99)
        assert bands * rows <= near_join.HASHES and 1 - (1 - threshold ** rows) ** bands >= 0.99


def test_repeated_rows_stay_once_among_near_copies(spark):
    import corpus_pipeline

    a, b, c = (prose(60, 50 + i) for i in range(3))
    docs = spark.createDataFrame([(0, a), (0, a), (1, a), (2, b), (2, b), (3, c)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, a), (2, b), (3, c)]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small)
        assert after.columns == docs.columns, name
        assert 0.5 * kept.count() < after.count() <= kept.count(), name
        kept = after
    encoded = corpus_pipeline.run(spark, small)
    assert encoded.count() == kept.count() and {"ids", "n_tokens"} <= set(encoded.columns)
    row = encoded.first()
    assert hashlib.sha256(bytes(row.ids)).hexdigest() and len(row.ids) == 4 * row.n_tokens
