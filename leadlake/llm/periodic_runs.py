"""Periodic runs of words: the same few words at least four times in a row.

A run is a stretch of words in which each word equals the one ``period`` words before
it, at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long, that neither
neighbouring word continues. Its period is the smallest one it has.

Periods are sought octave by octave, from P to 2P - 1 for each power of two P. A run
of such a period contains P words from a multiple of P on that recur one period later.
At each such boundary, fingerprints tell which distances repeat the words there, and a
Z-function in either direction how far the repetition reaches (the longest common
prefix of the text from the boundary and from one period later, and likewise backwards).

A long document is exploded into overlapping tiles, wider ones for longer periods, that
are solved in tasks of their own. What tiles cut in pieces is shuffled by document and
period and put together again. Other documents are one tile, solved where they are read.

A word is a run of characters other than the space and the ASCII controls 9 to 13. A
null text has no words. Repeated rows and repeated or null ids each keep a row of their
own; further columns are ignored, and an empty table gives an empty one. Words are
compared by 64-bit fingerprints. The words of one document must fit into a task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.words import mix, text_slices
from leadlake.session import fresh_dir

MIN_REPEATS = 4
MIN_WORDS = 6
# Words in the smallest tile, a power of two; shorter documents are not divided.
TILE_WORDS = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

PIECES = "array<struct<start:long,stop:long,period:long>>"
TILE = "struct<at:long,octave:int,octaves:int,last:boolean,codes:binary>"
FOUND_SCHEMA = f"row long, doc_id long, n_words long, words string, sha256 string, pieces {PIECES}, tile {TILE}"


class Pieces(NamedTuple):
    """Stretches of a tile with their periods."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


class Tile:
    """Fingerprints of all stretches of a sequence of numbers."""

    def __init__(self, codes: np.ndarray) -> None:
        self.n = len(codes)
        self.up, self.down = (np.concatenate([[np.uint64(1)], np.full(self.n, base, dtype=np.uint64)]).cumprod(dtype=np.uint64)
                              for base in (_BASE, _BASE_INVERSE))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64)) * self.up[:-1])])

    def z(self, place: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
        """How far the words from ``place`` on (way 1) or before it (way -1) recur ``period`` later."""
        room = self.n - place - period if way > 0 else place
        found = np.zeros(len(place), dtype=np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        later, scale = place + period, self.up[period]
        here, there = self.sums[place], self.sums[later]
        while step := step >> 1:
            size = np.where(found + step <= room, found + step, 0) * way
            same = (self.sums[place + size] - here) * scale == self.sums[later + size] - there
            found = np.where(same, np.maximum(found, size * way), found)
        return found

    def octave(self, p: int) -> Pieces:
        """All stretches that repeat with a period from ``p`` to ``2 * p - 1``."""
        blocks = (self.sums[p:] - self.sums[:-p]) * self.down[:self.n - p + 1]
        grid = np.zeros((len(blocks) // p + 2, p), dtype=np.uint64)
        grid.reshape(-1)[:len(blocks)] = blocks
        same = grid[1:] == grid[:-1, :1]
        # What already repeated at the boundary before is the same stretch.
        new = same.copy()
        new[1:] &= ~same[:-1]
        boundary, more = np.nonzero(new)
        place, period = boundary * p, more + p
        fits = place + period <= self.n
        place, period = place[fits], period[fits]
        return Pieces(place - self.z(place, period, -1), place + period + self.z(place, period, 1), period)


def find_pieces(codes: np.ndarray, octaves: range, cut_left: bool = False, cut_right: bool = False) -> Pieces:
    """Runs within ``codes``, and shorter stretches that may go on beyond an edge that was cut."""
    tile = Tile(codes)
    found = [tile.octave(1 << k) for k in octaves]
    start, stop, period = (np.concatenate([np.empty(0, dtype=np.int64), *part]) for part in zip(*found)) if found else (
        np.empty((3, 0), dtype=np.int64))
    cut = (cut_left & (start == 0)) | (cut_right & (stop == tile.n))
    size = stop - start
    kept = np.where(cut, size >= 2 * period, (size >= MIN_REPEATS * period) & (size >= MIN_WORDS))
    start, stop, period = start[kept], stop[kept], period[kept]
    # Multiples of a stretch's smallest period are periods too.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return Pieces(start[first], stop[first], period[first])


def octaves_of(n_words: int) -> range:
    """Octaves whose periods fit ``MIN_REPEATS`` times into so many words."""
    return range((n_words // MIN_REPEATS).bit_length())


def tiles_of(codes: np.ndarray, width: int) -> Iterator[dict]:
    """Overlapping tiles of a document: of ``width`` words for short periods, twice that for each further octave."""
    octave, octaves = 0, octaves_of(len(codes)).stop
    while octave < octaves:
        stop = min(max((width // 16).bit_length(), 1), octaves)
        for at in range(0, max(len(codes) - width // 2, 1), width // 2):
            yield {"at": at, "octave": octave, "octaves": stop, "last": at + width >= len(codes),
                   "codes": codes[at:at + width].astype(np.int32).tobytes()}
        octave, width = stop, 2 * width


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_PIECES = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("period", pa.int64())]))
_FOUND = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("words", pa.string()), ("sha256", pa.string()),
    ("pieces", _PIECES), ("tile", pa.struct([("at", pa.int64()), ("octave", pa.int32()), ("octaves", pa.int32()),
                                             ("last", pa.bool_()), ("codes", pa.binary())]))])


def _solve_documents(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column(2)):
            words = [_WORD.findall(text or "") for text in texts.to_pylist()]
            counts = np.array([len(w) for w in words])
            codes = pa.array([word for w in words for word in w], pa.large_string()).dictionary_encode().indices
            codes = np.split(codes.to_numpy().astype(np.int64), np.cumsum(counts)[:-1])
            ids = zip(*[batch.column(c)[start:start + len(texts)].to_pylist() for c in (0, 1)])
            # Short documents are solved side by side, with a number of its own after each.
            short = np.flatnonzero(counts <= tile_words)
            ends = np.cumsum(counts[short] + 1)
            line = np.concatenate([np.append(codes[k], -1 - k) for k in short]) if len(short) else np.empty(0, np.int64)
            found = find_pieces(line, octaves_of(int(counts[short].max(initial=0))))
            owner = np.searchsorted(ends, found.start, side="right")
            shift = np.concatenate([[0], ends])[owner]
            pieces: dict[int, list] = {}
            for k, *piece in zip(short[owner].tolist() if len(short) else (), (found.start - shift).tolist(),
                                 (found.stop - shift).tolist(), found.period.tolist()):
                pieces.setdefault(k, []).append(dict(zip(("start", "stop", "period"), piece)))
            rows = []
            for k, (row, doc_id) in enumerate(ids):
                text = " ".join(words[k])
                divided = counts[k] > tile_words
                whole = k in pieces or divided
                rows.append((row, doc_id, len(words[k]), text if whole else None, None if whole else _sha256(text),
                             pieces.get(k), None))
                for tile in tiles_of(codes[k], tile_words) if divided else ():
                    yield _records([(row, doc_id, None, None, None, None, tile)], _FOUND)
            yield _records(rows, _FOUND)


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, at, octave, octaves, last, codes in zip(*(column.to_pylist() for column in batch.columns)):
            found = find_pieces(np.frombuffer(codes, dtype=np.int32).astype(np.int64), range(octave, octaves), at > 0, not last)
            yield pa.RecordBatch.from_pydict({
                "row": np.full(len(found.start), row), "start": found.start + at, "stop": found.stop + at,
                "period": found.period})


def stitch(pieces: DataFrame) -> DataFrame:
    """Runs (row, start, length, period) of the ``pieces`` (row, start, stop, period) of documents."""
    so_far = Window.partitionBy("row", "period").orderBy("start", "stop")
    # Two stretches of one period are the same if they share that many words.
    apart = F.coalesce(F.col("start") > F.max("stop").over(so_far.rowsBetween(Window.unboundedPreceding, -1)) - F.col("period"),
                       F.lit(True))
    joined = pieces.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(so_far)).groupBy(
        "row", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") - F.col("start")
    return joined.where((length >= MIN_WORDS) & (length >= MIN_REPEATS * F.col("period"))).groupBy(
        "row", "start", length.alias("length")).agg(F.min("period").alias("period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            words, runs = batch.column(2)[k].as_py().split(" "), batch.column(3)[k].as_py() or []
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            for run in runs:
                dropped[run["start"] + run["period"]] += 1
                dropped[run["start"] + run["length"]] -= 1
            text = " ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c)[k:k + 1] for c in (0, 1, 3)), pa.array([text if runs else None], pa.string()),
                pa.array([_sha256(text)])], ["doc_id", "n_words", "runs", "collapsed", "collapsed_sha256"])


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Periodic runs of each document, and its text with each run cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by
    start; empty: none), ``collapsed``, the words that remain joined by single spaces (null if
    there is no run to cut), and ``collapsed_sha256``, the digest of the words that remain in any case.
    """
    spark = docs.sparkSession
    # Each row has a number, as ids may repeat; it is fixed once the table is written.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    path = fresh_dir(spark, "periodic-runs")
    rows.mapInArrow(partial(_solve_documents, tile_words=tile_words), FOUND_SCHEMA).write.parquet(path)
    found = spark.read.parquet(path)
    tiles = found.where("tile is not null").select("row", "tile.*")
    solved = tiles.repartition("row", "octave", "at").mapInArrow(
        _solve_tiles, "row long, start long, stop long, period long")
    runs = stitch(found.select("row", F.explode("pieces").alias("piece")).select("row", "piece.*").unionByName(solved))
    per_doc = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    schema = ("doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string, "
              "collapsed_sha256 string")
    changed = found.where("words is not null").select("row", "doc_id", "n_words", "words").join(per_doc, "row", "left").select(
        "doc_id", "n_words", "words", "runs").mapInArrow(_collapse, schema)
    same = found.where("sha256 is not null").select(
        "doc_id", "n_words", F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
        F.lit(None).cast("string").alias("collapsed"), F.col("sha256").alias("collapsed_sha256"))
    return changed.unionByName(same).withColumn("runs", F.coalesce("runs", F.array()))
