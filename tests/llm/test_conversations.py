"""Chat formatting and repair against plain Python versions, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from leadlake.llm import chat_format, chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, segments string, seen string"
MARKS = ["<|im_start|>", "<|im_end|>\n", "<\\|im_join|>", "</s>", "[INST] ok [/INST]", "<<SYS>>", "<|", "|>", "\\", ""]


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: control strings, nulls, ties, repeated rows and neighbours of one role."""
    draw = random.Random(5)
    rows = [(7, None, None, None), (7, 1, "user", ""), (7, 1, "user", ""), (None, 3, "user", "no id"),
            (9, 0, "assistant", "é 😀"), (9, 1, "assistant", "漢字"), (9, 2, "a<|im_sep|>b", "odd role")]
    for conv in range(20, 60):
        for turn in range(draw.randint(1, 9)):
            text = "".join(draw.choices(MARKS, k=draw.randint(0, 5)))
            rows.append((conv, turn, draw.choice(["system", "user", "assistant", "assistant"]), text))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)


def by_conversation(rows):
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(said) for conv, said in found.items()}


def test_formatted_turns_are_read_back(spark, turns):
    made = chat_format.format_conversations(frame(spark, turns)).select(
        "conv_id", chat_format.formatted_text().alias("formatted"), chat_format.loss_text().alias("trained"))
    got = {row.conv_id: row for row in made.withColumn(
        "turns", chat_format.read_turns(F.col("formatted"))).collect()}
    want = by_conversation(turns)
    assert got.keys() == want.keys()
    for conv, said in want.items():
        row = got[conv]
        assert [tuple(turn) for turn in row.turns] == [turn[2:] for turn in said]
        assert row.trained == "".join(text for *_, role, text in said if role == "assistant")
        # The template's own marks are the only ones left: one block per change of role.
        blocks = sum(1 for _ in itertools.groupby(said, key=lambda turn: turn[2]))
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == blocks
        assert not re.search(r"</?s>|\[/?INST\]", row.formatted)


def test_formatting_nothing(spark):
    assert chat_format.format_conversations(frame(spark, []).limit(0)).count() == 0


def cheapest(said) -> tuple[int, str, list[str]]:
    """All repairs side by side: for each state the least (cost, edits), whole edit strings compared."""
    best, seen = {"": (0, "", [])}, set()

    def insert(best):
        for _ in range(3):
            for state, (cost, edits, out) in list(best.items()):
                for new in {"": "u", "s": "u", "u": "a", "a": "u"}[state]:
                    option = cost + 2, edits + "I", [*out, {"u": "user:", "a": "assistant:"}[new]]
                    best[new] = min(best.get(new, option), option)
        return best

    best = insert(best)
    for *_, role, text in said:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        bad = not words or (role, text) in seen
        seen.add((role, text))
        extra = 0 if words[-1:] in set(".!?") - {""} else 1
        options = []
        for state, (cost, edits, out) in best.items():
            options.append((state, (cost + 3, edits + "D", out)))
            for new, name in () if bad else (("s", "system"), ("u", "user"), ("a", "assistant")):
                if new in {"": "su", "s": "u", "u": "a", "a": "u"}[state]:
                    if role[:1] == new:
                        options.append((new, (cost + extra, edits + "K", [*out, f"{role}:{text}"])))
                    elif new != "s":
                        options.append((new, (cost + 2 + extra, edits + "R", [*out, f"{name}:{text}"])))
        best = {}
        for state, option in options:
            best[state] = min(best.get(state, option), option)
        best = insert(best)
    return min(best[state] for state in ("", "a") if state in best)


def test_repairs_are_the_cheapest(spark):
    # Made-up conversations with every kind of fault.
    draw = random.Random(11)
    rows = [(1, None, None, None), (2, 5, "tool", "x."), (3, 0, "system", "only.")]
    for conv in range(10, 400):
        for turn in range(draw.randint(1, 12)):
            text = draw.choice(["", " \n", "same.", "cut", f"{turn} fine.", f"{turn} fine?\n", f"{turn} cut"])
            rows.append((conv, draw.choice([turn, turn, turn + 2]), draw.choice(["system", "user", "user", "assistant"]), text))
    got = {row.conv_id: row for row in chat_repair.summarize_repairs(chat_repair.repair_turns(frame(spark, rows))).collect()}
    want = by_conversation(rows)
    assert got.keys() == want.keys()
    for conv, said in want.items():
        cost, edits, out = cheapest(said)
        assert (got[conv].cost, got[conv].audit) == (cost, edits), said
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
        numbers = {turn for known, turn, *_ in said if known}
        assert got[conv].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repairing_nothing(spark):
    assert chat_repair.summarize_repairs(chat_repair.repair_turns(frame(spark, []).limit(0))).count() == 0


def test_long_conversation_keeps_little_in_memory():
    repair, waiting, most = chat_repair.Repair(), 0, 0
    for turn in range(20000):
        role = "user" if turn % 2 == 0 or turn % 7 == 0 else "assistant"
        waiting += 1 - sum(edit.row is not None for edit in repair.add((turn, role, "Fine.", None)))
        most = max(most, waiting)
    assert most < 100
