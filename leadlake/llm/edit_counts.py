"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at spaces where the tokenizer always starts a new
piece, so its token count is the sum over its leaves. The leaves carry a segment
tree of character and token sums. An edit walks down the tree to the leaves it
touches, encodes just those (and a neighbour, where the cut between them is no
longer certain), and updates the sums on the way up.

``build_trees`` stores the leaves' lengths and counts of every document once;
``count_after_edits`` brings them up to date with a table of edits.

Defined results for odd rows: a null text counts as empty; edits apply in ``edit_no``
order, each to the text that the earlier ones left, and are cut off at the
text's end; edits of unknown documents are ignored; rows that share a ``doc_id`` are
told apart by their text and each get all edits; an empty table stays empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.tokens import ENCODED_BYTES, encoder, tokenizer_path
from leadlake.llm.words import text_slices
from leadlake.session import fresh_dir

# A leaf ends at the first certain cut after this many characters.
LEAF_CHARS = 256
_LEAF = re.compile(r"(?s).{%d,}?\S(?= \S)|.+" % (LEAF_CHARS - 1))
TREE_SCHEMA = "doc_id long, text_hash long, leaf_chars array<int>, leaf_tokens array<int>"


class TokenTree:
    """A segment tree over the leaves of one text, with sums of characters and tokens."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, count) -> None:
        ends = np.cumsum(chars).tolist()
        self.leaves = [text[a:b] for a, b in zip([0, *ends], ends)] or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        self.sums[self.width:self.width + len(chars), 0] = chars
        self.sums[self.width:self.width + len(tokens), 1] = tokens
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        self._count = count
        self.encoded = 0

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place``, and the place within it."""
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.sums[node, 0] and self.sums[node + 1, 0]:
                place -= int(self.sums[node, 0])
                node += 1
        return node - self.width, place

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        self.sums[node] = len(text), tokens
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def _beside(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.leaves):
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, length: int, new: str) -> None:
        """Replaces ``length`` characters from ``start`` on by ``new``."""
        start = min(max(start, 0), self.n_chars)
        end = min(start + max(length, 0), self.n_chars)
        first, offset = self.find(start)
        last, rest = self.find(end)
        text = self.leaves[first][:offset] + new + self.leaves[last][rest:]
        # A cut is certain between a non-space and a space followed by a non-space.
        while (before := self._beside(first, -1)) is not None and not (
                self.leaves[before][-1:].strip() and text[:1] == " " and text[1:2].strip()):
            first, text = before, self.leaves[before] + text
        while (after := self._beside(last, 1)) is not None and not text[-1:].strip():
            last, text = after, text + self.leaves[after]
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)
        self._set(first, text, self._count(text))
        self.encoded += len(text)


def _build(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode_all = encoder(path).encode_all
    for batch in batches:
        for start, texts in text_slices(batch.column(2), ENCODED_BYTES):
            leaves = [_LEAF.findall(text or "") for text in texts.to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in leaves])]).astype(np.int32)
            flat = [leaf for x in leaves for leaf in x]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[start:start + len(texts)], "text_hash": batch.column(1)[start:start + len(texts)],
                "leaf_chars": pa.ListArray.from_arrays(ends, pa.array([len(x) for x in flat], pa.int32())),
                "leaf_tokens": pa.ListArray.from_arrays(ends, pa.array(encode_all(flat)[1], pa.int32()))})


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"))


def build_trees(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Stores the leaves of every document's tree: their lengths and token counts."""
    path = fresh_dir(spark, "token-trees")
    _keyed(docs).mapInArrow(partial(_build, path=tokenizer or tokenizer_path()), TREE_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _apply(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    count = encoder(path).count
    for batch in batches:
        for start, texts in text_slices(batch.column(1), ENCODED_BYTES):
            rows = []
            for k, text in enumerate(texts.to_pylist(), start):
                chars, tokens = (batch.column(c)[k].values.to_numpy() for c in (2, 3))
                edits = batch.column(4)[k].as_py() or []
                before = int(tokens.sum())
                tree = TokenTree(text or "", chars, tokens, count) if edits else None
                for edit in sorted(edits, key=lambda e: e["edit_no"]):
                    tree.edit(edit["start"], edit["length"], edit["replacement"] or "")
                rows.append((before, tree.n_tokens, tree.n_chars, len(edits), tree.encoded) if edits
                            else (before, before, int(chars.sum()), 0, 0))
            names = ("tokens_before", "n_tokens", "n_chars", "n_edits", "chars_encoded")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[start:start + len(texts)], **dict(zip(names, map(list, zip(*rows))))})


def count_after_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts before and after ``edits`` (doc_id, edit_no, start, length, replacement)."""
    per_doc = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.collect_list(F.struct("edit_no", "start", "length", "replacement")).alias("edits"))
    changes = trees.dropDuplicates(["doc_id", "text_hash"]).join(per_doc, "doc_id", "left")
    joined = _keyed(docs).join(changes, ["doc_id", "text_hash"]).select(
        "doc_id", "text", "leaf_chars", "leaf_tokens", "edits")
    return joined.mapInArrow(
        partial(_apply, path=tokenizer or tokenizer_path()),
        "doc_id long, tokens_before long, n_tokens long, n_chars long, n_edits long, chars_encoded long")
