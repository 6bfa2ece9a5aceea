"""Token-id files in byte-aligned variable-length coding, frequent ids shortest.

Every id gets a rank by how often it occurs in all texts. A rank takes 1 to 4 data bytes;
two bits of a separate control stream give its length, so four ids share a control byte.
Decoding looks each control byte up in a table of lengths and gathers the data bytes, all
in numpy.

A file holds blocks of documents in ascending id order, null ids last, as rows of a Parquet
table, so that any store Spark reaches will do. A block knows its range of documents, their
token counts, and the tokens of its file before it. Each document ends with ``END``; a null
or empty text has only that. The rank table lies beside the blocks.

Texts are cut where white space follows a word, which no token crosses. Each distinct piece
goes to the tokenizer once and is then remembered by its hash. Texts with other white space
than ASCII's are tokenized whole.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm.rows import stored
from eventpulse.llm.words import U64, find_words, in_parts, span_hashes

END = 2
REMEMBERED = 1_000_000  # pieces that a worker remembers at most
OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
BLOCK = ("part int, place int, before long, doc_ids array<long>, counts array<int>, "
         "control binary, data binary")

# For each control byte, the byte lengths of its four ids.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.int64)


def _ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places ``start .. start + length`` of every range, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def encode(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ranks below 2**32."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    length = 1 + (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = length - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = ranks.view(np.uint8)[_ragged(np.arange(len(ranks)) * 4, length)]
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out.ravel()[_ragged(np.arange(count) * 4, length)] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


@dataclass
class Pieces:
    """A tokenizer with the ids of the pieces it has met."""

    path: str
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, U64))
    start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    length: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __post_init__(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(self.path)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        if len(self.keys) > REMEMBERED:
            self.keys, self.start, self.length, self.ids = (a[:0] for a in (self.keys, self.start, self.length, self.ids))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.array([len(i) for i in found], np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([i for f in found for i in f], np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.keys, self.start, self.length = (
            keys[order], np.concatenate([self.start, start])[order], np.concatenate([self.length, length])[order])

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``END``, and their number in each text."""
        odd = pc.fill_null(pc.match_substring_regex(texts, OTHER_SPACE), False)
        if pc.any(odd).as_py():
            counts, parts = [], []
            for text, whole in zip(texts.to_pylist(), odd.to_pylist()):
                if whole:
                    ids = np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, END], np.uint32)
                else:
                    ids, _ = self.tokens(pa.array([text], pa.string()))
                counts.append(len(ids))
                parts.append(ids)
            return np.concatenate(parts), np.array(counts, np.int64)
        words = find_words(texts)
        # A piece reaches from the end of one word to the end of the next; the white space
        # after a text's last word is a piece of its own.
        cuts = np.sort(np.concatenate([words.end, words.text_at]))
        start, end = cuts[:-1], cuts[1:]
        start, end = start[end > start], end[end > start]
        keys = span_hashes(words.data, start, end, lower=False)
        unique, first, place = np.unique(keys, return_index=True, return_inverse=True)
        for _ in range(2):
            at = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
            new = np.flatnonzero(self.keys[at] != unique) if len(self.keys) else np.arange(len(unique))
            if not len(new):
                break
            if len(self.keys) > REMEMBERED:  # all is forgotten, so all is new
                new = np.arange(len(unique))
            data = words.data.tobytes()
            self._learn(unique[new], [data[a:b].decode("utf-8", "replace") for a, b in zip(
                start[first[new]].tolist(), end[first[new]].tolist())])
        at = at[place] if len(unique) else np.zeros(0, np.int64)
        length = self.length[at]
        ids = self.ids[_ragged(self.start[at], length)]
        ends = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(start, words.text_at)]
        return np.insert(ids, ends[1:], END), np.diff(ends) + 1


_loaded: dict[str, Pieces] = {}  # by path; kept while a Python worker lives


def _pieces(path: str) -> Pieces:
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, width, ids``: each text's ids with ``END``, as numbers of ``width`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            pieces = _pieces(tokenizer)
            width = 2 if pieces.tokenizer.get_vocab_size() <= 1 << 16 else 4
            ids, counts = pieces.tokens(batch["text"])
            data = np.ascontiguousarray(ids, f"<u{width}").tobytes()
            at = np.concatenate([[0], np.cumsum(counts)]) * width
            each = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(counts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "width": pa.array([width] * len(counts), pa.int32()),
                                   "ids": each.cast(pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, width int, ids binary")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of ``token_ids`` rows, and their number in each."""
    width = batch["width"][0].as_py()
    rows = batch["ids"].to_pylist()
    return np.frombuffer(b"".join(rows), f"<u{width}"), np.array([len(r) // width for r in rows], np.int64)


def _in_blocks(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut where their ids pass the limit in bytes."""
    for batch in batches:
        block = np.cumsum(pc.binary_length(batch["ids"]).to_numpy()) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def rank_ids(ids: DataFrame) -> list[int]:
    """All ids in use, the most frequent first: at most as many as the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                own = np.bincount(_ids(batch)[0], minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    counts = ids.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [r["id"] for r in sorted(counts.collect(), key=lambda r: (-r["n"], r["id"]))]


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write ``doc_id, text`` rows as token files at ``path``. The tokenizer's path must
    hold on every worker.

    Texts are tokenized once. Their ids are stored, counted, put in order and written.
    """
    spark = docs.sparkSession
    ids = stored(token_ids(docs, tokenizer), "token_files/ids")
    ranked = rank_ids(ids)
    spark.createDataFrame([(n, i) for i, n in enumerate(ranked)], "id long, rank long").coalesce(1).write.parquet(
        f"{path}/ranks")
    table = np.zeros(max(ranked, default=0) + 1, np.uint32)
    table[ranked] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(table)  # one number per id of the vocabulary

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for place, batch in enumerate(_in_blocks(batches)):
            numbers, counts = _ids(batch)
            control, data = encode(shared.value[numbers])
            yield pa.RecordBatch.from_pylist([{
                "part": part, "place": place, "before": before, "doc_ids": batch["doc_id"].to_pylist(),
                "counts": counts.tolist(), "control": control, "data": data}], schema=_BLOCK_SCHEMA)
            before += len(numbers)

    order = [F.col("doc_id").asc_nulls_last(), F.col("ids")]
    ordered = ids.repartitionByRange(order[0]).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, BLOCK).write.parquet(f"{path}/blocks")


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("place", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int32())), ("control", pa.binary()), ("data", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all before it."""
    return _read(spark, path, lambda ids: pa.array(ids, pa.int64()), "ids array<long>")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the checksum of the ids as 32-bit numbers."""
    return _read(spark, path, None, "n_tokens long, ids_crc32 long")


def _read(spark: SparkSession, path: str, listed, columns: str) -> DataFrame:
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    shared = spark.sparkContext.broadcast(np.array([r["id"] for r in ranks], np.uint32))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c)).alias("n")).collect()
    starts, total = [], 0
    for r in sorted(sizes):  # one row per file part
        starts.append((r["part"], total))
        total += r["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                at = np.concatenate([[0], np.cumsum(counts)])
                ids = shared.value[decode(row["control"], row["data"], int(at[-1]))]
                out = {"doc_id": pa.array(row["doc_ids"], pa.int64()),
                       "start": pa.array(row["begin"] + row["before"] + at[:-1])}
                if listed:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(at, pa.int32()), listed(ids))
                else:
                    little = ids.astype("<u4")
                    out["n_tokens"] = pa.array(counts)
                    out["ids_crc32"] = pa.array(
                        [zlib.crc32(little[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])], pa.int64())
                yield pa.record_batch(out)

    begins = spark.createDataFrame(starts, "part int, begin long")
    return blocks.join(F.broadcast(begins), "part").mapInArrow(run, f"doc_id long, start long, {columns}")
