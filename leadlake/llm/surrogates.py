"""Personal data replaced by surrogates that keep type, format, script and gender.

E-mail addresses, phone numbers, IPv4 addresses, payment card numbers and names
after a title are found in the text. Each distinct value gets one surrogate, drawn with a
secret key, so equal values stay equal everywhere (coreference). Surrogates are
checked against one another and against all values found; where two meet, one
is drawn anew, so distinct values stay distinct. Letters keep their case and
script, digits their grouping, card numbers their check digit, and names after a
female or male title get an ending of that gender.

Defined results for odd rows: a null text stays null, an empty one empty; rows that
share a ``doc_id`` are matched by their text too; an empty table stays empty; extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.words import text_slices
from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw

# Key of the replacements when the caller gives none; a real one belongs in a secret store.
DEFAULT_KEY = "surrogates"

# Titles that announce a name, with the gender they tell.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Signora", "госпожа", "г-жа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "господин", "г-н")
_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
# After a country code, an area code in brackets or one with a leading zero, groups have any length.
_LONG_PHONE = r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?|\(\d{2,5}\)[ .-]?|0\d{1,4}[ .-])\d{1,12}(?:[ .-]\d{2,8}){0,4}"
PATTERNS = (
    ("email", re.compile(r"[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")),
    ("ip", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")),
    ("card", re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])")),
    ("phone", re.compile(rf"(?<![\w.]){_LONG_PHONE}(?![\w-])|" r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,3}(?![\w-])|(?<!\w)\+\d{8,15}(?!\w)")),
    ("name", re.compile(rf"\b(?P<title>{'|'.join(FEMALE_TITLES + MALE_TITLES)})\b\.? (?P<name>(?=[^\W\d_a-z]){_NAME}(?: (?=[A-ZÀ-ÞА-Я]){_NAME})?)")),
)
MIN_PHONE_DIGITS = 9
# Failed draws of one length before a surrogate grows.
GROW_AFTER = 4
_DATE = re.compile(r"(?:19|20)\d\d[ .-]\d\d[ .-]\d\d\b")
# Letters that surrogates are spelled with, by script; names alternate the two groups.
SCRIPTS = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу"), "greek": ("βγδκλμνπρστ", "αειου")}
# Last letter of a surrogate name, by gender and script.
ENDINGS = {"f": {"latin": "a", "cyrillic": "а", "greek": "α"}, "m": {"latin": "o", "cyrillic": "й", "greek": "ς"}}


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        twice = int(d) * (2 - k % 2)
        total += twice - 9 * (twice > 9)
    return str(-total % 10)


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of personal data, without overlaps; equal things have equal values."""
    found, taken = [], bytearray(len(text))
    has_digit = any(d in text for d in "0123456789")
    for kind, pattern in PATTERNS:
        if kind == "email" and "@" not in text or kind in ("ip", "card", "phone") and not has_digit:
            continue
        for m in pattern.finditer(text):
            start, end = m.span("name" if kind == "name" else 0)
            value = text[start:end].lower()
            of = kind
            if kind in ("card", "phone"):
                value = re.sub(r"\D", "", value)
                if kind == "card" and luhn_digit(value[:-1]) != value[-1]:
                    of = "number"
                elif kind == "phone" and (len(value) < MIN_PHONE_DIGITS or _DATE.match(m[0])):
                    continue
            if kind == "name":
                of = "name_f" if m["title"] in FEMALE_TITLES else "name_m"
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                found.append((start, end, of, value))
    return sorted(found)


def _script(char: str) -> str:
    if "Ѐ" <= char <= "ӿ":
        return "cyrillic"
    return "greek" if "Ͱ" <= char <= "Ͽ" else "latin"


def surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """A value of the same kind and shape, drawn from the key, the value and the attempt.

    Every ``GROW_AFTER`` attempts it gets two characters longer after the first, as
    short values have too few surrogates of their own length.
    """
    stream = hashlib.shake_256(hmac.digest(key.encode(), f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    if kind != "ip":
        value = value[:1] * (1 + attempt // GROW_AFTER * 2) + value[1:]
    draws = iter(stream.digest(2 * len(value) + 16))

    def draw(choices: str) -> str:
        return choices[(next(draws) << 8 | next(draws)) % len(choices)]

    if kind == "ip":
        return ".".join(str(1 + (next(draws) << 8 | next(draws)) % 254) for _ in range(4))
    keep = len(value)
    if kind == "email":
        keep = value.rindex(".")
    out = []
    for k, char in enumerate(value):
        if k >= keep:
            out.append(char)
        elif char.isdigit():
            # Leading digits name the country or the card's network.
            out.append(char if kind in ("phone", "card") and k == 0 else draw("0123456789"))
        elif char.isalpha():
            consonants, vowels = SCRIPTS[_script(char)]
            out.append(draw(vowels if k % 2 else consonants))
        else:
            out.append(char)
    if kind == "card":
        out[-1] = luhn_digit("".join(out[:-1]))
    if kind.startswith("name_"):
        given = value.index(" ") if " " in value else len(value)
        out[given - 1] = ENDINGS[kind[-1]][_script(value[0])]
    return "".join(out)


def shaped(new: str, old: str) -> str:
    """The surrogate in the layout of one mention: its upper case and its digit grouping."""
    if not any(c.isalpha() for c in old):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in old) + "".join(digits) if "." not in new else new
    # Letters that a surrogate grew by stand after the first and take the case of the second.
    cases = old[:1] + (old[1:2] or " ") * (len(new) - len(old)) + old[1:]
    return "".join(n.upper() if o.isupper() else n for n, o in zip(new, cases))


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(2)):
            rows = [
                (batch.column(0)[first + k].as_py(), batch.column(1)[first + k].as_py(), *entity)
                for k, text in enumerate(texts.to_pylist()) for entity in find_entities(text or "")
            ]
            columns = zip(*rows) if rows else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_hash", "start", "end", "kind", "value"])


def _draw(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        made = [surrogate(*x, key) for x in zip(rows["kind"], rows["value"], rows["attempt"])]
        yield pa.RecordBatch.from_pydict({**rows, "attempt": pa.array(rows["attempt"], pa.int32()),
                                          "surrogate": pa.array(made, pa.string())})


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def assign_surrogates(spark: SparkSession, values: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value), with no surrogate used twice or equal to a value."""
    schema = "kind string, value string, attempt int, surrogate string"
    left = values.select("kind", "value", F.lit(0).alias("attempt"))
    real = values.select(F.col("value").alias("surrogate")).distinct()
    done = None
    while True:
        drawn = left.mapInArrow(partial(_draw, key=key), schema)
        if done is not None:
            drawn = drawn.unionByName(done)
        # The earliest draw keeps a contested surrogate; later ones draw again.
        owner = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("owner"))
        judged = drawn.join(owner, "surrogate").join(real.withColumn("is_real", F.lit(True)), "surrogate", "left")
        mine = F.struct("attempt", "kind", "value") == F.col("owner")
        judged = _stored(spark, judged.select(
            "kind", "value", "attempt", "surrogate", (mine & F.col("is_real").isNull()).alias("kept")), "surrogates")
        done = judged.where("kept").drop("kept")
        left = judged.where("not kept").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if left.isEmpty():
            return done.select("kind", "value", "surrogate")


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            out, counts = [], []
            for text, entities in zip(texts.to_pylist(), batch.column(2)[first:first + len(texts)].to_pylist()):
                parts, at = [], 0
                for entity in sorted(entities or [], key=lambda e: e["start"]):
                    old = text[entity["start"]:entity["end"]]
                    parts += [text[at:entity["start"]], shaped(entity["surrogate"], old)]
                    at = entity["end"]
                out.append(None if text is None else "".join(parts) + text[at:])
                counts.append(len(entities or []))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[first:first + len(texts)],
                                              "text": pa.array(out, pa.string()), "n_replaced": pa.array(counts, pa.int64())})


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """(doc_id, text, n_replaced) with every detected value replaced by its surrogate."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    mentions = _stored(spark, docs.mapInArrow(
        _detect, "doc_id long, text_hash long, start int, end int, kind string, value string"), "mentions")
    surrogates = assign_surrogates(spark, mentions.select("kind", "value").distinct(), key)
    per_text = mentions.join(surrogates, ["kind", "value"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end", "surrogate")).alias("entities"))
    joined = docs.join(per_text, ["doc_id", "text_hash"], "left").select("doc_id", "text", "entities")
    return joined.mapInArrow(_replace, "doc_id long, text string, n_replaced long")


def run_surrogates(spark: SparkSession, root: str) -> DataFrame:
    return replace_personal_data(spark, read_raw(spark, root, "documents"))
