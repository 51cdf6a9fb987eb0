"""The search for periodic runs against a plain search, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from leadlake.llm import periodic_runs

SCHEMA = "doc_id long, text string, row string, runs string, words string"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            stop = i
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            size = stop + period - i
            if stop > i and size >= max(6, 4 * period):
                found.setdefault((i, size), period)
            i = stop + 1
    return sorted((start, size, period) for (start, size), period in found.items())


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "go " * 5, "go " * 6, "go\n" * 500, "a b " * 90 + "a", "x " * 7 + "y " * 7 + "x " * 9]
    for _ in range(120):
        words = []
        while len(words) < draw.randint(1, 400):
            unit = draw.choices("abcdé", k=draw.choice([1, 2, 3, 5, 8, 13, 40]))
            words += unit * draw.choice([1, 1, 3, 4, 5, 9])
            words = words[:draw.randint(len(words) // 2, len(words))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile_words", [periodic_runs.TILE_WORDS, 64, 16])
def test_all_runs_are_found(spark, tile_words):
    texts = made_up_texts()
    rows = [(k // 2, text, "clash", "clash", "clash") for k, text in enumerate(texts)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3), tile_words).collect()
    got = sorted((row.doc_id, row.n_words, [tuple(run) for run in row.runs], row.collapsed or "", row.collapsed_sha256)
                 for row in found)
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        want.append((doc_id, len(words), runs, kept if runs else "", hashlib.sha256(kept.encode()).hexdigest()))
    assert got == sorted(want)


def test_no_documents(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
