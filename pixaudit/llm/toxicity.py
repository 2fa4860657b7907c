"""Toxicity categories predicted by a chain of linear classifiers.

The chain follows the order of its categories.  Each category has a logistic
model over the presence of telling words and word beginnings, and every later
model also sees the probabilities of the earlier categories.  In training
these are out-of-fold predictions, so that a later model meets them as
uncertain as they will be on new texts.  A fold takes no part in the choice of
the words by which it is predicted.

Word beginnings count beside whole words because inflected and compound forms
of one insult share them.  NULL and empty texts hold no features and get the
probability of such a text.  Without labels of both kinds every probability
is 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixaudit.llm import logistic
from pixaudit.llm.frames import stored, text_batches

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)  # lengths of word beginnings
CACHED_WORDS = 200_000
FOLDS = 5


@dataclass(frozen=True)
class ChainModel:
    """Weights per category: one per feature, one per earlier category, and the intercept."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: tuple[np.ndarray, ...]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """One row per text and one column per category."""
        found = np.zeros((len(present), 0))
        for w in self.weights:
            found = np.column_stack([found, logistic.sigmoid(_inputs(present, found) @ w)])
        return found if self.weights else np.zeros((len(present), len(self.categories)))


def _inputs(present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack([present, earlier, np.ones(len(present))])


def fit_chain(present: np.ndarray, labels: dict[str, np.ndarray], fold: np.ndarray, columns: list[list[int]],
              vocabulary: dict[str, int], l2: float = 1e-5) -> ChainModel:
    """Fit the categories in the order of ``labels``, each on the out-of-fold probabilities of those before it.

    ``columns[f]`` are the features chosen without fold ``f``, the last item those chosen on all rows.
    """
    if not len(present) or any(y.all() or not y.any() for y in labels.values()):
        return ChainModel(tuple(labels), vocabulary, ())
    earlier = np.zeros((len(present), 0))
    weights = []
    for y in labels.values():
        held_out = np.zeros(len(y))
        for f, chosen in enumerate(columns[:-1]):
            own = fold == f
            if own.any() and not own.all():
                x = _inputs(present[:, chosen], earlier)
                held_out[own] = logistic.sigmoid(x[own] @ logistic.fit(x[~own], y[~own], l2))
        weights.append(logistic.fit(_inputs(present[:, columns[-1]], earlier), y, l2))
        earlier = np.column_stack([earlier, held_out])
    return ChainModel(tuple(labels), vocabulary, tuple(weights))


def word_features(vocabulary: dict[str, int]):
    """A function from a text to the positions of the vocabulary entries it holds."""
    known: dict[str, tuple[int, ...]] = {}

    def of_word(word: str) -> tuple[int, ...]:
        forms = {word, *(word[:n] + "*" for n in STEMS if len(word) > n)}
        return tuple(vocabulary[f] for f in forms if f in vocabulary)

    def of_text(text: str) -> list[int]:
        if len(known) > CACHED_WORDS:
            known.clear()
        found: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            hits = known.get(word)
            if hits is None:
                hits = known[word] = of_word(word)
            if hits:
                found.update(hits)
        return sorted(found)

    return of_text


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), bool)
    for i, hits in enumerate(rows):
        out[i, hits] = True
    return out


def _strength(n: Column, hits: Column, total: int, toxic: int) -> Column:
    """G-squared statistic of a form that ``n`` of ``total`` texts hold, ``hits`` of the ``toxic`` ones among them."""
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = toxic / total
    cells = [(hits, n * share), (n - hits, n * (1 - share)), (toxic - hits, (total - n) * share),
             (total - n - toxic + hits, (total - n) * (1 - share))]
    return sum((part(a.cast("double"), b) for a, b in cells), F.lit(0.0))


def telling_words(rows: DataFrame, size: int, folds: int = FOLDS) -> list[list[str]]:
    """The words and word beginnings whose presence separates ``_label`` 1 from 0 most.

    One list per ``_fold``, chosen on the rows outside it, and one chosen on all rows.
    """
    parts = [F.col("_fold") != f for f in range(folds)] + [F.lit(True)]
    sums = [c for i, part in enumerate(parts)
            for c in (F.count_if(part).alias(f"n{i}"), F.count_if(part & (F.col("_label") == 1)).alias(f"hits{i}"))]
    totals = rows.agg(*sums).first()
    usable = [i for i in range(len(parts)) if 0 < totals[f"hits{i}"] < totals[f"n{i}"]]
    if not usable:
        return [[] for _ in parts]
    words = F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    forms = lambda w: F.array(w, *(F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS))
    each = rows.select("_label", "_fold", F.explode(F.array_distinct(F.flatten(F.transform(words, forms)))).alias("form"))
    counts = stored(each.where("form is not null").groupBy("form").agg(*sums), "word-forms")
    best = [counts.select(F.lit(i).alias("part"), "form",
                          _strength(F.col(f"n{i}"), F.col(f"hits{i}"), totals[f"n{i}"], totals[f"hits{i}"]).alias("g"))
            .orderBy(F.desc("g"), "form").limit(size) for i in usable]
    found = reduce(DataFrame.union, best).collect()
    return [sorted(r.form for r in found if r.part == i) for i in range(len(parts))]


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 20_000, vocabulary_size: int = 300) -> ChainModel:
    """Fit the chain ``severe_toxic``, ``toxic`` on at most ``max_rows`` labelled documents, chosen by a hash.

    A document labelled toxic counts as severely toxic when it holds at least
    as many telling toxic forms as the median toxic document.  The overall
    category comes last, so that it sees what the other says.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    rows = (text_batches(documents).select(id_col, F.coalesce(text_col, F.lit("")).alias("_text"))
            .join(F.broadcast(chosen), id_col).withColumn("_fold", F.pmod(F.xxhash64(F.lit("fold"), id_col), F.lit(FOLDS))))
    words = telling_words(rows, vocabulary_size)
    forms = {form: i for i, form in enumerate(sorted(set().union(*words)))}
    columns = [[forms[w] for w in chosen_words] for chosen_words in words]
    vocabulary = {form: i for i, form in enumerate(words[-1])}

    @F.pandas_udf("array<int>")
    def present(text: pd.Series) -> pd.Series:
        return text.map(word_features(forms))

    sample = rows.select(id_col, "_label", "_fold", present("_text").alias("hits")).toPandas().sort_values(id_col)
    x, fold = _matrix(sample["hits"].tolist(), len(forms)), sample["_fold"].to_numpy()
    toxic = sample["_label"].to_numpy() == 1
    if not toxic.any():
        return fit_chain(x, {"severe_toxic": toxic, "toxic": toxic}, fold, columns, vocabulary)
    own = x[:, columns[-1]]
    telling = own[toxic].mean(0) > own[~toxic].mean(0) if (~toxic).any() else np.ones(len(vocabulary), bool)
    amount = own[:, telling].sum(1)
    return fit_chain(x, {"severe_toxic": toxic & (amount >= np.median(amount[toxic])), "toxic": toxic}, fold, columns, vocabulary)


def predict(model: ChainModel, text: Column) -> Column:
    """A struct with the probability of every category."""
    kind = ", ".join(f"{c} double" for c in model.categories)

    @F.pandas_udf(kind)
    def scored(texts: pd.Series) -> pd.DataFrame:
        of_text = word_features(model.vocabulary)
        rows = _matrix([of_text(t) for t in texts], len(model.vocabulary))
        return pd.DataFrame(model.probabilities(rows), columns=list(model.categories))

    return scored(F.coalesce(text, F.lit("")))
