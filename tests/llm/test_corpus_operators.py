"""Corpus operators against plain Python versions, on small documents made up for the tests."""

from __future__ import annotations

import collections
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlake.llm import (
    decontamination,
    edit_counts,
    jaccard_groups,
    quality_ranking,
    quality_rules,
    secret_scan,
    simple8b,
    source_mixing,
    surrogates,
)
from leadlake.llm.tokens import Encoder, tokenizer_path, word_starts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, total string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, tiny, repeated, near-copied and long texts."""
    long = prose(1, 400)
    near = long.split()
    near[7] = "changed"
    odd = [None, "", " \n\t ", "one", "a b", "a b", long, long, " ".join(near), "é ñ 漢字 😀\n\n x  ", prose(2, 9000),
           "same line here\nsame line here\nother", "go " * 120, prose(3, 60)]
    return dict(enumerate(odd, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 4 == 0 else f"s{k % 3}", "clash", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_rules_count_like_plain_python(docs, texts, nothing):
    got = by_id(quality_rules.apply_rules(docs))
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        runs = collections.Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))
        assert tuple(got[doc_id])[1:6] == want, doc_id
        assert got[doc_id]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert quality_rules.apply_rules(nothing).count() == 0


def test_token_table_round_trip(spark, docs, texts, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    start = 0
    for row in sorted(simple8b.encode_documents(spark, docs).collect()):
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [simple8b.END_ID]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), row["doc_id"]
        start += len(ids)
    assert simple8b.encode_documents(spark, nothing).count() == 0


def test_words_from_memory_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    texts = ["it's a word word. word, Word? word.. word.' word's.", " word.", "word.", ".", "a. b.\n c.  d.  e! é. ſ; x1. 1. we'll!",
             "word.\nword. word:\n\nword; <s> </s>."]
    encoder = Encoder(tokenizer_path())
    for _ in range(2):
        for text in texts:
            assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_are_cut_only_where_a_piece_starts():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    # Texts made up for the test, with marks of the tokenizer as plain text.
    draw, parts = random.Random(3), [
        " ", "  ", "\n", "\n\n", "\t", "\0", "\r\n", "\x1f", "\x85", "\u00a0", "\u2009", "\u3000", "\u200d", "'s", "'", "'re", "don't", "é", "ñ", "×",
        "÷", "ß", "İ", "½", "ª", "Ω", "日本", "😀", "12", "a", "Bc", "_", ".", " .", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(5000)]
    tokenizer.encode_special_tokens = True
    encoder = Encoder(tokenizer_path())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert encoder.count(text) == len(ids), text
    raw = np.frombuffer("Près d'ici, a word.\nTwo  words".encode(), np.uint8)
    assert np.flatnonzero(word_starts(raw)).tolist() == [5, 7, 11, 12, 14, 19, 20, 21, 24]


def test_packing_any_values():
    draw = np.random.default_rng(1)
    for _ in range(50):
        lengths = draw.integers(1, 150, 4)
        values = np.concatenate([draw.integers(0, 1 << int(draw.integers(1, 64)), n, dtype=np.uint64) for n in lengths])
        words, per_doc, escaped = simple8b.pack(values, lengths)
        assert (simple8b.unpack(words, escaped) == values).all()
        first = simple8b.unpack(words[:per_doc[0]], escaped)
        assert (first == values[:lengths[0]]).all()


def test_ranking_tells_held_out_junk(spark):
    # Made-up labels: running text is good, text in capitals and symbols bad.
    rows = [(k, prose(k, 80) if k % 2 else prose(k, 80).upper().replace(" ", "## ")) for k in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, quality int")
    got = by_id(quality_ranking.score_documents(spark, docs, labels))
    held = [row for row in got.values() if row["held_out"] and row["doc_id"] < 300]
    assert len(held) > 30 and all(row["predicted"] == row["doc_id"] % 2 for row in held)
    assert len(got) == 302 and all(0 <= row["score"] <= 1 for row in got.values())
    kept = quality_ranking.keep_good(spark, docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {
        k for k, row in got.items() if row["predicted"]}


def test_every_labelled_document_takes_part_in_the_ranking(spark):
    # Made-up features: the label is the first one. Two bad documents among many good ones still meet all of them.
    def labelled(bad, good):
        return spark.range(bad + good).select("id", (F.col("id") >= bad).cast("int").alias("quality")).select(
            F.col("id").alias("doc_id"), "quality", F.transform(F.sequence(F.lit(1), F.lit(quality_ranking.N_FEATURES)), lambda k: F.when(
                k == 1, F.col("quality")).when(k == 2, F.col("id")).otherwise(0).cast("float")).alias("features"))

    for bad, good in ((2, 30_000), (15_000, 15_000)):
        groups = quality_ranking.deal_groups(labelled(bad, good), {0: bad, 1: good})
        ids = groups.select(F.explode(F.concat("good", "bad")).alias("f")).select(F.col("f")[1])
        assert ids.distinct().count() == bad + good


def test_pair_sums_equal_those_of_single_pairs():
    draw = np.random.default_rng(5)
    good, bad, weights = draw.normal(size=(7, 4)), draw.normal(size=(3, 4)), draw.normal(size=4)
    n, slope, curve = 0, np.zeros(4), np.zeros((4, 4))
    for x in (g - b for g in good for b in bad):
        p = 1 / (1 + np.exp(-x @ weights))
        n, slope, curve = n + 1, slope + (1 - p) * x, curve + p * (1 - p) * np.outer(x, x)
    assert np.allclose(quality_ranking.pair_sums(good, bad, weights), [n, *slope, *curve.ravel()])


def test_secret_formats_and_guess_cost(spark):
    # Credentials made up for the test.
    text = "Password: 'abc' token=abcdef1 AKIA" + "Z" * 16 + " " + "0f" * 12 + " passphrase is x9$Kq2!vLp, pwd=changeme"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = by_id(secret_scan.scan_secrets(docs))
    assert tuple(got[1])[1:4] == (1, 1, 1)
    assert [s.split(":")[0] for s in got[1]["spans"].split(",")] == ["assign", "access", "hex", "guess"]
    assert got[2]["spans"] == got[3]["spans"] == ""
    assert secret_scan.guess_cost("password") < secret_scan.guess_cost("P@ssw0rd2021") < secret_scan.guess_cost("x9$Kq2!vLp")


def test_benchmark_items_are_found_inside_documents(spark, nothing):
    item, other = prose(50, 30), prose(51, 20)
    rows = [(1, prose(52, 5000) + " " + item.upper() + " " + prose(53, 5000)), (2, prose(54, 500)), (3, None), (4, item[:80])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    assert [tuple(r)[:2] for r in decontamination.find_items(spark, docs, tests).collect()] == [(1, 7)]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(spark, docs, tests).collect()} == {2, 3, 4}
    assert decontamination.find_items(spark, nothing, tests).count() == 0


def test_mix_meets_targets(spark, docs, nothing):
    draw = random.Random(5)
    rows = [(k, "w " * draw.randint(0, 40), draw.choice(["a", "b", "c", "c", "c", None])) for k in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.mix_report(spark, frame).collect()
    assert len(got) == 900 and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    taken = collections.Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
    for source, target, size in {(r["source"], r["target"], r["source_size"]) for r in got}:
        assert abs(taken[source] - target) <= 80 and target <= 2 * size
    assert source_mixing.mix_documents(spark, docs).columns == docs.columns
    assert source_mixing.mix_report(spark, nothing).count() == 0


def test_edits_keep_counts_exact(spark, docs, texts, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    draw, edits, after = random.Random(9), [], {k: t or "" for k, t in texts.items()}
    for k in texts:
        for n in range(6):
            start, length, new = draw.randint(0, 3000), draw.choice([0, 1, 30, 900]), draw.choice(["", " ", "\n x", "new words ", "'s"])
            edits.append((k, n, start, length, new))
            start = min(start, len(after[k]))
            after[k] = after[k][:start] + new + after[k][start + length:]
    table = spark.createDataFrame(edits, "doc_id long, edit_no int, start int, length int, replacement string")
    got = by_id(edit_counts.count_after_edits(docs, edit_counts.build_trees(spark, docs), table))
    for k, text in after.items():
        assert got[k]["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids), k
    assert edit_counts.count_after_edits(nothing, edit_counts.build_trees(spark, nothing), table).count() == 0


def test_components_equal_all_pairs(spark, docs, texts, nothing):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    want = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    want[a] = min(want[a], want[b])
    got = by_id(jaccard_groups.similar_components(spark, docs))
    assert {k: tuple(r)[1:] for k, r in got.items()} == {k: (len(sets[k]), want[k]) for k in sets}
    assert jaccard_groups.similar_components(spark, nothing).count() == 0


def test_surrogates_keep_distinctness_and_coreference(spark, nothing):
    # People and numbers made up for the test.
    rows = [(k, f"Mail p{k}x@mail.example.com or P{k}X@mail.example.com, ask Mrs. Anna Smith, +1 (555) 010-{k:04d}") for k in range(200)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    got = by_id(surrogates.replace_personal_data(spark, docs))
    mails = [re.findall(r"\S+@[\w.]+\w", got[k]["text"]) for k in range(200)]
    assert all(a == b.lower() for a, b in mails) and len({a for a, _ in mails}) == 200
    assert not {a for a, _ in mails} & {f"p{k}x@mail.example.com" for k in range(200)}
    assert len({re.search(r"Mrs\. (\w+ \w+)", got[k]["text"])[1] for k in range(200)}) == 1
    assert got[200]["text"] is None and got[201]["text"] == ""
    assert surrogates.replace_personal_data(spark, nothing).count() == 0
