"""Secret scan: known credential formats, and values that would be hard to guess.

Three formats are found by pattern: assignments to credential names, access key
ids and long hexadecimal strings. Beyond those, whatever stands as a value in a
credential context is rated by its guess cost: the cheapest way to build it from
common words, dates, repeats, keyboard walks and brute-force spans, in powers of
ten. Values over ``MIN_COST`` are reported as ``guess`` spans.

Defined results for odd rows: a null or empty text has no spans; repeated rows
are scanned row by row; an empty table stays empty; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.words import text_slices
from leadlake.sources.tables import read_raw

# Kinds in report order. A match under its least length is dropped, and the
# text it covers is not searched again.
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")
MIN_ASSIGN, MIN_ACCESS = 6, 20

# Wider contexts, whose values count only when they are hard to guess.
CONTEXT = re.compile(
    r"""(?ai:\b(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret|token|api[_ -]?key|auth[_ -]?key)\b)"""
    r"""["']?\s*(?:[:=]+>?|\bis\b)\s*["'`]?(?P<value>[^\s"'`<>,;]+)""")
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")

# A value that takes more than ten to this power guesses is reported.
MIN_COST = 8.0
MIN_VALUE = 6

# Words that common passwords are made of, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "princess", "sunshine",
    "football", "baseball", "shadow", "superman", "batman", "trustno", "iloveyou", "hello", "freedom", "whatever",
    "secret", "test", "example", "changeme", "default", "guest", "root", "user", "pass", "token", "key", "api",
    "summer", "winter", "spring", "autumn", "love", "qwerty", "the", "your", "my", "here", "none", "null", "true",
    "false", "value", "string", "placeholder", "insert", "demo", "sample", "dummy", "fake", "xxx",
)
_WORD_COST = {w: math.log10(k + 2) for k, w in enumerate(COMMON_WORDS)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
# Rows of a keyboard; a walk goes along a row in either direction.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {pair for row in KEYBOARD_ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_DATE = re.compile(r"(?:(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d))")
_UNLEET = str.maketrans("@013457$!", "aoleastsi")


def _brute_cost(char: str) -> float:
    """Guesses for one character, as a power of ten, by the size of its class."""
    if char.isdigit():
        return 1.0
    if char.isalpha():
        return math.log10(26) if char.islower() else math.log10(52)
    return math.log10(33)


def guess_cost(value: str) -> float:
    """Least number of guesses that builds ``value`` from known parts, as a power of ten.

    ``best[i]`` is the cheapest split of the first i characters. Repeats and
    walks are extended step by step, so the time grows with the length alone.
    """
    lower = value.lower()
    plain = lower.translate(_UNLEET)
    n = len(value)
    best = [0.0] * (n + 1)
    in_brute = [False] * (n + 1)
    # A further part costs a little, as its place has to be guessed too.
    join = math.log10(2)
    repeat_from = walk_from = 0
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if value[start].isdigit() and (found := _DATE.match(value, start)):
            dates.setdefault(found.end(), []).append(start)
    for end in range(1, n + 1):
        at = end - 1
        cost = best[at] + _brute_cost(value[at]) + (0 if in_brute[at] else join)
        brute = True
        if at and lower[at] != lower[at - 1]:
            repeat_from = at
        if at and (lower[at - 1], lower[at]) not in _NEXT:
            walk_from = at
        parts = [(s, 4.0) for s in dates.get(end, ())]
        if end - repeat_from >= 3:
            parts.append((repeat_from, _brute_cost(value[at]) + math.log10(end - repeat_from)))
        if end - walk_from >= 3:
            parts.append((walk_from, 1.7 + math.log10(end - walk_from)))
        for length in range(2, min(_LONGEST_WORD, end) + 1):
            word = plain[end - length:end]
            if word in _WORD_COST:
                typed = value[end - length:end]
                parts.append((end - length, _WORD_COST[word] + (0 if typed == word else math.log10(4))))
        for start, part in parts:
            if best[start] + part + join < cost:
                cost, brute = best[start] + part + join, False
        best[end], in_brute[end] = cost, brute
    return best[n]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three known formats, by start and then kind."""
    lower = text.lower()
    found = []
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m["value"]) >= MIN_ASSIGN]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def guessed_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Values in credential contexts, outside the ``known`` spans, that are hard to guess."""
    lower = text.lower()
    if not any(hint in lower for hint in _HINTS):
        return []
    found = []
    for m in CONTEXT.finditer(text):
        value = m["value"].rstrip(".!?)]}")
        start = m.start("value")
        end = start + len(value)
        if any(s < end and start < e for s, _, e in known) or len(value) < MIN_VALUE:
            continue
        if guess_cost(value) >= MIN_COST:
            found.append((start, 3, end))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            rows = []
            for text in texts.to_pylist():
                known = known_spans(text or "")
                kinds = [kind for _, kind, _ in known]
                every = sorted(known + guessed_spans(text or "", known))
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                             hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(every)))
            n_assign, n_access, n_hex, digest, spans = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[first:first + len(texts)], "n_assign": n_assign, "n_access": n_access,
                "n_hex": n_hex, "base_sha256": digest, "spans": spans})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts of the known formats, a digest of their spans, and all spans."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_secrets(read_raw(spark, root, "documents"))
