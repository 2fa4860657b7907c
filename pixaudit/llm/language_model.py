"""Bigram language model with deleted interpolation.

The probability of a word after another is a mixture of the maximum-likelihood
bigram estimate, the unigram estimate and a uniform share for unknown words.
The weights depend on how often the context word was seen; they are learned by
expectation-maximisation on held-out counts: the words of a training document
are looked up in the counts of all the others.

Counts of a large corpus fit neither one task nor a broadcast, and one row per
word position costs many times the text.  So documents are packed into blocks
of about a million words.  Each block asks for its distinct words and bigrams
once, as sorted packed keys; the keys are dealt by hash, summed over all
blocks, and the sums go back to the blocks that asked.  A block then scores
its documents alone.  A frequent word or bigram is one key per block, so it
makes no hot task.

Words are runs of characters other than ASCII white space with A-Z in lower
case; every text ends with one end token, which also stands before its first
word.  NULL counts as the empty text.  Bigrams are told apart by 48-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixaudit.llm.frames import stored, text_batches
from pixaudit.llm.url_filter import LOWER, UPPER

END = np.uint64(1) << np.uint64(63)  # the end token's key; words have this bit set as well
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_TOKENS = 400_000
BUCKET_KEYS = 500_000  # keys that one counting task gets from all blocks together
STEPS = 20  # steps per decade in which probabilities are tallied for the fit
BUCKETS_PER_TASK, BLOCKS_PER_TASK = 4, 6
TALLY = ["context", "bigram", "unigram", "n"]
CONTEXTS = 32  # context-frequency buckets, one per power of two


def pack(values: np.ndarray) -> bytes:
    """64-bit integers, compressed byte plane by byte plane, so that small values take little room."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def word_keys(text: Column) -> Column:
    words = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as one row per block: ids, lengths, distinct word keys and the place of every token's key."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = np.concatenate([x for w in rows["words"] for x in (w.astype(np.int64).view(np.uint64) | END, [END])])
        keys, codes = np.unique(tokens, return_inverse=True)
        return pd.DataFrame({"block": [number], "ids": [rows["id"].to_numpy()], "train": [rows["train"].to_numpy()],
                             "lengths": [rows["words"].map(len).to_numpy() + 1], "keys": [pack(np.diff(keys, prepend=np.uint64(0)))],
                             "codes": [pack(codes)]})

    waiting: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        waiting.append(frame)
        size += int(frame["words"].map(len).sum()) + len(frame)
        if size >= BLOCK_TOKENS:
            yield block(pd.concat(waiting, ignore_index=True))
            waiting, size, number = [], 0, number + 1
    if size:
        yield block(pd.concat(waiting, ignore_index=True))


class Block:
    """The tokens of a block and the distinct keys it asks for, in the order of the answers."""

    def __init__(self, row, buckets: int):
        words = np.cumsum(unpack(row.keys), dtype=np.uint64)
        codes = unpack(row.codes).astype(np.uint32)
        self.lengths = np.asarray(row.lengths)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        end = np.uint32(np.searchsorted(words, END))
        before = np.concatenate([[end], codes[:-1]])  # a text follows the end of another
        pairs, pair = np.unique(before.astype(np.uint64) << np.uint64(32) | codes, return_inverse=True)
        mixed = (words[pairs >> np.uint64(32)] * MIX ^ words[pairs & np.uint64(0xFFFFFFFF)]) * MIX
        mixed ^= mixed >> np.uint64(31)
        keys = np.concatenate([words, (mixed * MIX) >> np.uint64(16)])
        self.bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((keys, self.bucket))
        self.keys, self.bucket = keys[order], self.bucket[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.word, self.context, self.pair = place[codes], place[before], place[len(words) + pair]

    def training_counts(self, train) -> np.ndarray:
        """How often each key occurs in the block's training documents."""
        own = np.repeat(np.asarray(train, bool), self.lengths)
        return np.bincount(self.word[own], minlength=len(self.keys)) + np.bincount(self.pair[own], minlength=len(self.keys))


def _questions(buckets: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                block = Block(row, buckets)
                counts = block.training_counts(row.train)
                starts = np.flatnonzero(np.diff(block.bucket, prepend=-1))
                out = [(int(block.bucket[a]), row.block, pack(np.diff(block.keys[a:b] // np.uint64(buckets), prepend=np.uint64(0))),
                        pack(counts[a:b])) for a, b in zip(starts, [*starts[1:], len(block.keys)])]
                yield pd.DataFrame(out, columns=["bucket", "block", "keys", "counts"])

    return run


def _answers(buckets: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(unpack(k), dtype=np.uint64) for k in frame["keys"]]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, place, np.concatenate([unpack(c) for c in frame["counts"]]).astype(np.int64))
        words = totals[keys * np.uint64(buckets) + np.uint64(frame["bucket"].iloc[0]) >= END]
        ends = np.cumsum([len(a) for a in asked])
        out = pd.DataFrame({"block": frame["block"], "bucket": frame["bucket"],
                            "totals": [pack(t) for t in np.split(totals[place], ends[:-1])], "types": 0, "tokens": 0})
        out.loc[out.index[0], ["types", "tokens"]] = [int((words > 0).sum()), int(words.sum())]
        return out

    return run


def _context(counts: np.ndarray) -> np.ndarray:
    """The context-frequency bucket: 0 for unseen contexts, then one per power of two."""
    return np.minimum(np.frexp(counts.astype(float))[1], CONTEXTS - 1)


def _totals(answers: pd.DataFrame) -> np.ndarray:
    return np.concatenate([unpack(t) for t in answers.sort_values("bucket")["totals"]]).astype(np.int64)


def _joined(buckets: int, all_tokens: int):
    """The block with the totals it asked for, and a tally of held-out probabilities.

    The tally covers the words of the block's training documents, each without its own counts.
    """
    def run(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(own.itertuples(index=False))
        block, totals = Block(row, buckets), _totals(answers)
        document = np.repeat(np.arange(len(block.lengths)), block.lengths)
        train = np.repeat(np.asarray(row.train, bool), block.lengths)

        def deleted(place: np.ndarray, seen_as: np.ndarray) -> np.ndarray:
            keys, at, counts = np.unique(np.concatenate([document * len(totals) + seen_as, document * len(totals) + place]),
                                         return_inverse=True, return_counts=True)
            own = np.bincount(at[:len(seen_as)], minlength=len(keys))
            return totals[place] - own[at[len(seen_as):]]

        context, word, pair = deleted(block.context, block.word), deleted(block.word, block.word), deleted(block.pair, block.pair)
        steps = lambda p: np.where(p > 0, np.round(STEPS * np.log10(np.maximum(p, 1e-300))), 1).astype(np.int64)
        # The context's occurrences before the word's own document are as many as its continuations there.
        bigram = steps(np.minimum(1, np.maximum(pair, 0) / np.maximum(context, 1)))
        unigram = steps(np.maximum(word, 0) / max(1, all_tokens))
        tallied = pd.DataFrame({"context": _context(np.maximum(context, 0)), "bigram": bigram, "unigram": unigram})[train]
        tallied = tallied.groupby(TALLY[:3]).size().reset_index(name="n")
        return own.assign(totals=[pack(totals)], **{c: [tallied[c].to_numpy(np.int64)] for c in TALLY})

    return run


def mixture_weights(tally: pd.DataFrame, uniform: float, rounds: int = 100) -> np.ndarray:
    """Weights of bigram, unigram and uniform estimate per context bucket, by expectation-maximisation.

    ``tally`` counts held-out words by context bucket and by the logarithms of
    their estimates in ``STEPS`` per decade, where 1 stands for an estimate of 0.
    """
    probability = lambda steps: np.where(steps > 0, 0.0, 10.0 ** (steps / STEPS))
    p = np.column_stack([probability(tally["bigram"].to_numpy(float)), probability(tally["unigram"].to_numpy(float)),
                         np.full(len(tally), uniform)])
    n, context = tally["n"].to_numpy(float), tally["context"].to_numpy(int)
    weights = np.tile([0.3, 0.6, 0.1], (CONTEXTS, 1))
    for _ in range(rounds):
        part = p * weights[context]
        part *= (n / part.sum(1))[:, None]
        # One pseudo-count each keeps every weight above 0 and settles buckets without data.
        sums = np.column_stack([np.bincount(context, part[:, i], CONTEXTS) for i in range(3)]) + [0.3, 0.6, 0.1]
        weights = sums / sums.sum(1, keepdims=True)
    weights[0] = [0.0, 1 - weights[0, 2] / weights[0, 1:].sum(), weights[0, 2] / weights[0, 1:].sum()]  # no bigram estimate
    return weights


def _score(buckets: int, weights: np.ndarray, tokens: int, types: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one block at a time, since a batch may hold many
                row = SimpleNamespace(**{name: batch.column(name)[i].as_py() for name in batch.schema.names})
                block, totals = Block(row, buckets), unpack(row.totals).astype(np.int64)
                word, context, pair = totals[block.word], totals[block.context], totals[block.pair]
                w = weights[_context(context)]
                p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(1, tokens) + w[:, 2] / (types + 1)
                base = np.log10((word + 0.1) / (tokens + 0.1 * (types + 1)))
                per_text = lambda x: np.add.reduceat(x, block.starts)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(row.ids, pa.int64()), "held_out": ~np.asarray(row.train, bool), "n_tokens": block.lengths,
                    "n_known": per_text((word > 0).astype(np.int64)), "train_tokens": np.full(len(block.lengths), tokens),
                    "base_score": per_text(base), "score": per_text(np.log10(p))})

    return run


def score(documents: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``is_training`` holds.  ``score`` is
    its log10 probability of the text; ``base_score`` is that of a unigram
    model with 0.1 added to every count.  Ids must be whole numbers.
    """
    rows = text_batches(documents).select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_training, F.lit(False)).alias("train"),
                            word_keys(F.col(text_col)).alias("words"))
    blocks = stored(rows.mapInPandas(_blocks, "block long, ids array<long>, train array<boolean>, lengths array<long>, "
                                              "keys binary, codes binary"), "blocks")
    asked, n_blocks = blocks.agg(F.coalesce(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")), F.lit(0)), F.count("*")).first()
    buckets = 1 + int(asked) // BUCKET_KEYS
    questions = blocks.mapInPandas(_questions(buckets), "bucket long, block long, keys binary, counts binary")
    answers = stored(questions.repartition(1 + buckets // BUCKETS_PER_TASK, "bucket").groupBy("bucket").applyInPandas(
        _answers(buckets), "block long, bucket long, totals binary, types long, tokens long"), "totals")
    types, tokens = answers.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    # Blocks and totals meet once; both the fit and the scores read what is written here.
    by_block = lambda df: df.repartition(1 + n_blocks // BLOCKS_PER_TASK, "block").groupBy("block")
    schema = T.StructType([*blocks.schema, T.StructField("totals", T.BinaryType()),
                           *(T.StructField(c, T.ArrayType(T.LongType())) for c in TALLY)])
    joined = stored(by_block(blocks).cogroup(by_block(answers.select("block", "bucket", "totals")))
                    .applyInPandas(_joined(buckets, tokens), schema), "counted-blocks")
    tally = (joined.select(F.inline(F.arrays_zip(*TALLY))).groupBy(*TALLY[:3]).agg(F.sum("n").alias("n")).toPandas())
    weights = mixture_weights(tally, 1 / (types + 1))
    kind = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return (joined.select("ids", "train", "lengths", "keys", "codes", "totals")
            .mapInArrow(_score(buckets, weights, tokens, types), kind).withColumnRenamed("id", id_col))
