"""Token counts of whole texts, with huge documents cut into overlapping chunks.

Most texts are encoded whole.  A text longer than ``chunk_chars`` is cut into
chunks that overlap, the chunks are dealt over all tasks and encoded with
offsets, and neighbouring chunks are spliced at a boundary that both encodings
share.  A boundary is proven stable when no piece of the vocabulary holds the
two characters beside it next to each other: no merge can then cross it,
whatever stands around.  Where an overlap has no such boundary it is doubled
until it has one or reaches the end of the text.

NULL counts as the empty text, which has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.llm.frames import read_file, slices, text_batches

SPACE = "▁"  # how pieces write a space


def inner_pairs(processor) -> set[str]:
    """Every pair of neighbouring characters inside a piece of the vocabulary."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}


def _plain(processor, text: str) -> bool:
    """Whether the model reads ``text`` as it stands, but for its mark of spaces."""
    seen = processor.normalize(text)
    return seen.removeprefix(SPACE) == text.replace(" ", SPACE).removeprefix(SPACE)


def stable_cut(text: str, at: int, overlap: int, pairs: set[str], plain) -> int:
    """The first proven boundary at or after ``at``, or the end of the text."""
    while at < len(text):
        window = text[at - 1:at + overlap]
        if plain(window):
            marked = window.replace(" ", SPACE)
            for i in range(1, len(marked)):
                if marked[i - 1:i + 1] not in pairs:
                    return at - 1 + i
        at, overlap = at + len(window) - 1, 2 * overlap
    return len(text)


def chunks(text: str, chunk_chars: int, overlap: int, pairs: set[str], plain) -> Iterator[tuple[str, int, int]]:
    """(chunk, first byte, last byte) with the bytes of the chunk whose tokens are its own."""
    low = 0
    while low < len(text):
        high = stable_cut(text, low + chunk_chars, overlap, pairs, plain)
        before = text[max(0, low - overlap):low]
        own = text[low:high]
        first = len(before.encode())
        yield before + own + text[high:high + overlap], first, first + len(own.encode())
        low = high


def own_tokens(processor, chunk: str, first: int, last: int) -> int:
    """Tokens of ``chunk`` that begin between the bytes ``first`` and ``last``, both token boundaries.

    A character outside the vocabulary is several tokens, of which all but the
    last have no width and stand at its first byte.
    """
    pieces = processor.encode(chunk, return_type="proto").pieces
    total = len(chunk.encode())
    if any(p.begin < cut < p.end for p in pieces for cut in (first, last)):
        raise ValueError("neighbouring chunks share no token boundary where one was proven")
    return sum(first <= p.begin and (p.begin < last or last == total) for p in pieces)


def count_tokens(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 50_000, overlap_chars: int = 256) -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``."""
    model = read_file(model_path)
    id_type = df.schema[id_col].dataType.simpleString()
    rows = text_batches(df).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > chunk_chars

    def load():
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=model)

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = load()
        for frame in frames:
            counts = [len(ids) for part in slices(frame["text"].tolist()) for ids in processor.encode(part, num_threads=1)]
            yield pd.DataFrame({"id": frame["id"], "n_bytes": frame["n_bytes"], "n_tokens": counts})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = load()
        pairs = inner_pairs(processor)
        for frame in frames:
            for key, text in zip(frame["key"], frame["text"]):
                for chunk, first, last in chunks(text, chunk_chars, overlap_chars, pairs, lambda t: _plain(processor, t)):
                    yield pd.DataFrame({"key": [key], "chunk": [chunk], "first": [first], "last": [last]})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = load()
        for frame in frames:
            counts = [own_tokens(processor, *c) for c in zip(frame["chunk"], frame["first"], frame["last"])]
            yield pd.DataFrame({"key": frame["key"], "n": counts})

    short = rows.where(~is_long).mapInPandas(whole, f"id {id_type}, n_bytes long, n_tokens long")
    # The row itself is the key of its chunks, so equal ids stay apart.
    long = rows.where(is_long).withColumn("key", F.struct("id", "n_bytes", F.monotonically_increasing_id().alias("row")))
    key_type = f"struct<id:{id_type},n_bytes:bigint,row:bigint>"
    pieces = (long.select(F.to_json("key").alias("key"), "text")
              .mapInPandas(cut, "key string, chunk string, first long, last long")
              .repartition(F.xxhash64("key", "first", "chunk"))
              .mapInPandas(count, "key string, n long")
              .groupBy("key").agg(F.sum("n").alias("n_tokens"))
              .withColumn("key", F.from_json("key", key_type))
              .select("key.id", "key.n_bytes", "n_tokens"))
    return short.unionByName(pieces).withColumnRenamed("id", id_col)
