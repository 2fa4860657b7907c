"""Byte-level BPE encoding and decoding with a table of distinct words.

BPE never merges across the words its split pattern makes, so a word has the
same ids wherever it stands.  Spark splits the texts into words; each task
keeps a table of the distinct words it has met, encodes a word only when it is
new, and joins the ids back by word position.  Decoding joins every id with
its piece and concatenates the pieces.

The word table lives in the task instead of a shuffled table: joining ids back
to every word position through a shuffle moves several times the input, while
a task-local table moves nothing and loses nothing with a lost executor.

NULL and empty texts have no ids and decode to the empty string.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixaudit.llm.frames import free_name, read_file, release_memory, text_batches

# The split pattern of byte-level BPE vocabularies, with white space as Unicode defines it.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
                r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
# Characters of the words a task remembers before it starts its table anew; this bounds memory, not results.
WORD_TABLE_CHARS = 500_000


def load_vocabulary(path: str) -> str:
    """The text of a ``tokenizers`` file, checked to be plain byte-level BPE."""
    text = read_file(path).decode()
    spec = json.loads(text)
    split = spec.get("pre_tokenizer") or {}
    if (spec["model"].get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or spec.get("normalizer") or not split.get("use_regex", True)):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary without normaliser and prefix space")
    return text


def split_words(text: Column, special: list[str]) -> Column:
    """The words of ``text`` in order; concatenated they give ``text`` again.

    ``special`` strings are words of their own and nothing is matched across them.
    A text with characters that the JVM's Unicode tables do not know stays one
    word, which the vocabulary's own library then splits when it encodes it.
    """
    words = lambda t: F.regexp_extract_all(t, F.lit(WORD_PATTERN), F.lit(0))
    text = F.coalesce(text, F.lit(""))
    unknown = text.rlike(r"\p{Cn}")
    if not special:
        return F.when(unknown, F.array(text)).otherwise(words(text))
    any_special = "|".join("\\Q" + s + "\\E" for s in special)
    parts = F.split(text, f"(?={any_special})|(?<={any_special})")
    apart = F.flatten(F.transform(parts, lambda p: F.when(p.isin(special), F.array(p)).otherwise(words(p))))
    holds = F.lit(False)
    for s in special:
        holds = holds | F.contains(text, F.lit(s))
    return F.when(unknown, F.array(text)).when(holds, apart).otherwise(words(text))


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of ``values`` up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)])


def _encoder(vocabulary: str, words_col: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        release_memory()  # what earlier tasks of this worker have left
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        table: dict[str, list[int]] = {}
        table_chars = 0
        for batch in batches:
            lists = batch.column(words_col)
            coded = lists.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if table_chars > WORD_TABLE_CHARS:
                table.clear()
                table_chars = 0
            new = [w for w in distinct if w not in table]
            table_chars += sum(map(len, new))
            for at in range(0, len(new), 4_000):
                part = new[at:at + 4_000]
                table.update(zip(part, (e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False))))
            by_word = pa.array([table[w] for w in distinct], pa.list_(pa.uint32()))
            by_position = by_word.take(coded.indices)
            ids = by_position.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(by_position).to_numpy(zero_copy_only=False))])
            ends = ends[np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))].astype(np.int64)
            counts = np.diff(ends, prepend=0)
            kept = [i for i, name in enumerate(batch.schema.names) if name != words_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), _packed(ids, ends).cast(pa.binary()), pa.array(counts, pa.int64())],
                names=[*(batch.schema.names[i] for i in kept), "ids", "n_tokens"])
        del tokenizer, table
        release_memory()

    return encode


def encode(df: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens`` to every row.

    Input columns named ``ids`` or ``n_tokens`` are replaced.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    special = [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]
    df = text_batches(df).drop("ids", "n_tokens")
    words_col = free_name(df, "words")
    schema = T.StructType([*df.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    return (df.withColumn(words_col, split_words(F.col(text_col), special))
            .mapInArrow(_encoder(vocabulary, words_col), schema))


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_table(vocabulary: str) -> pa.Array:
    """The bytes of every piece, at the position of its id."""
    spec = json.loads(vocabulary)
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    to_byte = _byte_of_char()
    pieces = {i: bytes(to_byte[c] for c in piece) for piece, i in spec["model"]["vocab"].items() if i not in special}
    pieces |= special
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())


def _decoder(vocabulary: str, ids_col: str, out_col: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(vocabulary)
        for batch in batches:
            packed = batch.column(ids_col).fill_null(b"")
            ends = np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False)) // 4
            ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
            found = pieces.take(pa.array(ids[ids < len(pieces)]))
            if len(found) < len(ids):
                ends = np.concatenate([[0], np.cumsum(ids < len(pieces))])[ends]
            lengths = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))])
            data = b"".join(found.to_pylist()) if found.offset else found.buffers()[2]
            raw = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(np.concatenate([[0], lengths[ends]]).astype(np.int64)), data or pa.py_buffer(b"")])
            try:
                text = raw.cast(pa.string())
            except pa.ArrowInvalid:  # ids that cut a character in two
                text = pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, out_col])

    return decode


def decode(df: DataFrame, vocabulary_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``: the text of the packed ids; ids outside the vocabulary stand for nothing."""
    df = text_batches(df).drop(out_col)
    schema = T.StructType([*df.schema.fields, T.StructField(out_col, T.StringType())])
    return df.mapInArrow(_decoder(load_vocabulary(vocabulary_path), ids_col, out_col), schema)
