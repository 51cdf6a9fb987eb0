"""Token ids in a compact binary table: Simple-8b words with an index per document.

A 64-bit word holds a 4-bit selector and as many ids as fit at that selector's
width. Ids over 60 bits leave the stream through an escape word that points into
a list beside it. Documents start at a word of their own, so a block can be
decoded whole with array operations, or one document at a time.

The file format is a Parquet table of blocks in ascending ``doc_id`` order. A
block holds whole documents, about ``BLOCK_IDS`` ids.

Defined results for odd rows: a null or empty text gives just the end id;
documents that share a ``doc_id`` follow one another, ordered by their text's
hash; an empty table gives no blocks; extra input columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm.tokens import ENCODED_BYTES, encoder, tokenizer_path
from leadlake.llm.words import text_slices
from leadlake.session import fresh_dir, limit_batches
from leadlake.sources.tables import read_raw

END_ID = 2
BLOCK_IDS = 1 << 18

# Selector k + 1 packs COUNTS[k] ids of BITS[k] bits each into 60 bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15

BLOCK_SCHEMA = (
    "file int, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<int>, doc_words array<int>, "
    "words binary, escaped binary"
)
_ARROW_BLOCK = pa.schema([
    ("file", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int32())), ("doc_words", pa.list_(pa.int32())), ("words", pa.binary()),
    ("escaped", pa.binary()),
])


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value takes, at least 1."""
    width = np.ones(len(values), dtype=np.uint8)
    for bits in (*BITS[:-1], 60):
        width[values >> np.uint64(bits) > 0] = bits + 1
    return width


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, words of each document, escaped values) for documents laid end to end."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    left = np.minimum(np.repeat(np.cumsum(lengths), lengths) - np.arange(n), 60).astype(np.uint8)
    width = _widths(values)
    # widest[p][i]: widest of the p values from i on, for p a power of two.
    widest, p = {1: width}, 1
    while p < 32:
        longer = widest[p].copy()
        np.maximum(longer[:-p], widest[p][p:], out=longer[:-p]) if p < n else None
        p *= 2
        widest[p] = longer
    selector = np.full(n, ESCAPE, dtype=np.uint8)
    for k in range(len(COUNTS) - 1, -1, -1):
        count, bits = COUNTS[k], BITS[k]
        p = 1 << (count.bit_length() - 1)
        shift = count - p
        fits = (widest[p] <= bits) & (left >= count)
        if shift and shift < n:
            fits[:-shift] &= widest[p][shift:] <= bits
        selector[fits] = k + 1
    step = np.array((0, *COUNTS, 1), dtype=np.uint8)[selector].tobytes()
    places, at = [], 0
    while at < n:
        places.append(at)
        at += step[at]
    places = np.array(places, dtype=np.int64)
    chosen = selector[places]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k, (count, bits) in enumerate(zip(COUNTS, BITS), 1):
        here = np.flatnonzero(chosen == k)
        for j in range(count if len(here) else 0):
            words[here] |= values[places[here] + j] << np.uint64(bits * j)
    out = np.flatnonzero(chosen == ESCAPE)
    words[out] |= np.arange(len(out), dtype=np.uint64)
    ends = np.searchsorted(places, np.cumsum(lengths))
    return words, np.diff(ends, prepend=0), values[places[out]]


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values that ``pack`` laid into ``words``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array((0, *COUNTS, 1))[chosen]
    places = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), dtype=np.uint64)
    for k, (count, bits) in enumerate(zip(COUNTS, BITS), 1):
        here = np.flatnonzero(chosen == k)
        mask = np.uint64((1 << bits) - 1)
        for j in range(count if len(here) else 0):
            values[places[here] + j] = (words[here] >> np.uint64(bits * j)) & mask
    out = np.flatnonzero(chosen == ESCAPE)
    values[places[out]] = escaped[(words[out] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values


def _blocks(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(path).encode
        file, before = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.array([len(p) for p in parts])
            words, doc_words, escaped = pack(np.concatenate(parts), lengths)
            row = (file, before, size, doc_ids, lengths, doc_words, words.tobytes(), escaped.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _ARROW_BLOCK)],
                                              schema=_ARROW_BLOCK)

        for batch in batches:
            for first, texts in text_slices(batch.column(1), ENCODED_BYTES):
                ids = batch.column(0)[first:first + len(texts)].to_pylist()
                for doc_id, tokens in zip(ids, encode_texts(texts.to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(np.append(tokens, np.uint32(end_id)))
                    size += len(tokens) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        before, doc_ids, parts, size = before + size, [], [], 0
        if parts:
            yield block()

    return encode


def write_token_table(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encodes every text, ends it with ``end_id`` and writes the blocks to the new folder ``path``."""
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    blocks = ordered.mapInArrow(_blocks(tokenizer or tokenizer_path(), end_id), BLOCK_SCHEMA)
    blocks.write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, each with ``start``: the number of ids in all blocks before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file: few enough for one ordered window.
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("file_start"))
    return blocks.join(files, "file").withColumn("start", F.col("file_start") + F.col("ids_before"))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escaped"], np.uint64))
            lengths = np.array(row["doc_lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * (end - n):4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + ends - lengths,
                "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64()),
            })


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Decodes a token table: per document its start among all ids, its length and checksum."""
    blocks = read_blocks(spark, path).select("start", "doc_ids", "doc_lengths", "words", "escaped")
    return blocks.mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], np.uint64)
            escaped = np.frombuffer(row["escaped"], np.uint64)
            at, ids = 0, []
            for n in row["doc_words"]:
                ids.append(unpack(words[at:at + n], escaped).astype(np.int64))
                at += n
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.array(ids, pa.list_(pa.int64()))})


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of a token table, each document decoded from its own words."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path).select("doc_ids", "doc_words", "words", "escaped")
    return blocks.mapInArrow(_decode_ids, "doc_id long, ids array<long>")


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Writes ``docs`` as a token table in the shared folder and returns its document index."""
    limit_batches(spark)
    path = fresh_dir(spark, "token-table")
    write_token_table(docs, path)
    return document_index(spark, path)


def run_token_table(spark: SparkSession, root: str) -> DataFrame:
    return encode_documents(spark, read_raw(spark, root, "documents"))
