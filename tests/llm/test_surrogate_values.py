"""Surrogates of short values, with people and numbers made up for the tests."""

from __future__ import annotations

import re
import string

from leadlake.llm import surrogates


def test_initials_and_short_names_get_distinct_surrogates(spark):
    names = [*string.ascii_uppercase, *(a + b for a in "ABCDEFGHIJ" for b in "abcdefghij")]
    rows = [(k, f"Ask {title} {name}, please") for k, (title, name) in enumerate((t, n) for t in ("Ms.", "Mr.") for n in names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(spark, docs).collect()]
    new = {re.fullmatch(r"Ask M[sr]\. ([A-Z][a-z]*), please", text)[1] for text in got}
    assert len(new) == len(rows) and not new & set(names)


def test_grown_surrogates_keep_case_and_grouping():
    assert surrogates.shaped("kado", "AB") == "KADO" and surrogates.shaped("kado lima", "Xy Anna") == "Kado Lima"
    assert surrogates.shaped("12345678901", "123-456-789") == "123-456-78901"


def test_phone_numbers_with_long_groups_are_found():
    for phone in ("+49 171 2345678", "030 12345678", "0171 2345678", "(030) 12345678", "+49 (0)171 2345678", "+1 7435553824",
                  "+33 6 12 34 56 78", "06 12 34 56 78", "+1 (743) 555-3824", "743-555-3824", "+491712345678"):
        text = f"Call {phone}, or write."
        assert [(text[a:b], kind) for a, b, kind, _ in surrogates.find_entities(text)] == [(phone, "phone")], phone
    for other in ("2024-01-15 12", "0.12345678901", "in 1999 12345678 people", "12.34567890", "030 1234"):
        assert surrogates.find_entities(f"It was {other}.") == [], other
