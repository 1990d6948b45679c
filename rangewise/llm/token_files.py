"""Token ids of documents in compact binary files that are read back without parsing.

Ids are replaced by their frequency rank, so that common tokens need one byte. A document's ranks
are stored as a stream of control bytes (two bits for the length of each of four ranks) followed
by a stream of data bytes of 1 to 4 bytes a rank. Both streams are decoded with table lookups on
whole arrays.

A folder of token files holds

* ``data/part-*``: documents in ascending order of their key, within and across files. A document
  is a header (key, flags, ids, data bytes; little-endian ``<qBIQ``), control bytes, data bytes
  and a line feed.
* ``ranks``: a Parquet table with the token id of each rank.
* ``index``: a Parquet table with the documents and ids of each file and the ids before it.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from rangewise.llm.segments import SegmentIds, flatten
from rangewise.llm.storage import written
from rangewise.llm.words import slices, split_words, utf8

HEADER = "<qBIQ"
HEADER_SIZE = struct.calcsize(HEADER)
NULL_KEY = 1
FILE_BYTES = 16 << 20
#: Data bytes of each of the four ranks of a control byte.
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-len(ranks) % 4 + len(ranks), np.uint8)
    codes[: len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < size[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes."""
    size = LENGTHS[control].reshape(-1)[:n].astype(np.int64)
    at = np.cumsum(size) - size
    data = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    value = data[at]
    for i in range(1, int(size.max(initial=1))):
        value |= data[at + i] << np.uint32(8 * i)
    return value & MASKS[size]


_workers: dict[str, tuple[Tokenizer, SegmentIds | None]] = {}


def worker_tokenizer(tokenizer_file: str) -> tuple[Tokenizer, SegmentIds | None]:
    """This worker's tokenizer; with known words if white space only parts them."""
    if tokenizer_file not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = Tokenizer.from_file(tokenizer_file)
        ids = lambda text: own.encode(text, add_special_tokens=False).ids
        encode = lambda words: flatten([e.ids for e in own.encode_batch_fast(words, add_special_tokens=False)])
        parted = ids(" a\n\tb  c ") == ids("a") + ids("b") + ids("c")
        _workers[tokenizer_file] = own, SegmentIds(encode) if parted else None
    return _workers[tokenizer_file]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ids of every whole text, ``end_id`` last, as little-endian 32-bit integers."""
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = worker_tokenizer(tokenizer_file)
        for batch in slices(batches, "text"):
            if known:
                words = split_words(batch.column("text"))
                ids, sizes = known.look_up(utf8(batch.column("text"))[0], words.starts, words.ends)
                at = np.concatenate([[0], np.cumsum(sizes)])[words.offsets]
            else:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids, sizes = flatten([e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)])
                at = np.concatenate([[0], np.cumsum(sizes)])
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            values = [ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(values, pa.binary())], names=["key", "ids"])

    return rows.mapInArrow(run, "key long, ids binary")


def frequency_ranks(tokens: DataFrame) -> DataFrame:
    """One row per token id that occurs, with its rank from 0 by falling frequency.

    The result has at most as many rows as the vocabulary has ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                new = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                new[: len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    order = Window.orderBy(F.desc("n"), "id")
    return counts.select("id", "n", (F.row_number().over(order) - 1).alias("rank"))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize every whole text and write the ids to a new ``folder``, in ascending order of the key.

    A null text gives only ``end_id``. Null keys come first; equal keys stay together, in the order
    of their ids. An empty table gives a folder without documents. Other columns are left out.
    """
    spark = docs.sparkSession
    tokens = written(tokenize(docs, tokenizer_file, end_id, key, text), compression="zstd")
    frequency_ranks(tokens).write.parquet(f"{folder}/ranks")
    table = {r["id"]: r["rank"] for r in spark.read.parquet(f"{folder}/ranks").select("id", "rank").collect()}
    rank_of = np.zeros(max(table, default=0) + 1, np.uint32)
    rank_of[list(table)] = list(table.values())
    shared = spark.sparkContext.broadcast(rank_of)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for number, ids in zip(batch.column("key").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(ids.as_buffer(), "<u4")
                control, data = pack(shared.value[ids])
                header = struct.pack(HEADER, number or 0, NULL_KEY * (number is None), len(ids), len(data))
                records.append(header + control + data)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(records, pa.binary())], names=["key", "record"])

    total = tokens.agg(F.sum(F.length("ids"))).first()[0] or 0
    files = max(1, total // 3 // FILE_BYTES)
    # Range bounds of the keys; each file gets one range.
    bounds = sorted(set(tokens.approxQuantile("key", [i / files for i in range(1, files)], 0.1 / files))) if files > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    (
        tokens.mapInArrow(encode, "key long, record binary")
        .repartitionById(len(bounds) + 1, F.coalesce(part, F.lit(0)).cast("int"))
        .sortWithinPartitions("key", "record")
        .select(F.col("record").cast("string"))
        .write.option("compression", "none")
        .text(f"{folder}/data")
    )
    totals = _contents(spark, folder).mapInArrow(_totals, "file int, docs long, ids long")
    before = F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals.withColumn("start", before).write.parquet(f"{folder}/index")


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return spark.read.format("binaryFile").load(f"{folder}/data").select(number.alias("file"), "content")


def _records(content: np.ndarray) -> Iterator[tuple[int | None, int, int, int]]:
    """Key, number of ids, position of the control bytes and number of data bytes of each document."""
    at = 0
    while at < len(content):
        key, flags, n, size = struct.unpack_from(HEADER, content, at)
        at += HEADER_SIZE
        yield None if flags & NULL_KEY else key, n, at, size
        at += (n + 3) // 4 + size + 1


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column("file"), batch.column("content")):
            sizes = [n for _, n, _, _ in _records(np.frombuffer(content.as_buffer(), np.uint8))]
            yield pa.RecordBatch.from_pydict({"file": pa.array([file.as_py()], pa.int32()), "docs": [len(sizes)], "ids": [sum(sizes)]})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.
    """
    ranked = spark.read.parquet(f"{folder}/ranks").orderBy("rank").select("id").collect()
    # One number per file, of which the driver holds the list in any case.
    starts = {r["file"]: r["start"] for r in spark.read.parquet(f"{folder}/index").select("file", "start").collect()}
    shared = spark.sparkContext.broadcast((np.array([r["id"] for r in ranked], "<u4"), starts))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, starts = shared.value
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                content, start, rows = np.frombuffer(content.as_buffer(), np.uint8), starts[file], []
                for key, n, at, size in _records(content):
                    data_at = at + (n + 3) // 4
                    ids = token_ids[unpack(content[at:data_at], content[data_at : data_at + size], n)]
                    rows.append((key, start, n, ids.tobytes()))
                    start += n
                    if len(rows) == 1000:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    return _contents(spark, folder).mapInArrow(decode, "key long, start long, n_tokens long, ids binary")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "start", "n_tokens", "ids"])
