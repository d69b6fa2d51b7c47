"""Fill-in-the-middle texts against plain cuts by index. All texts are made up."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venturelens.llm import fill_in_middle

SCHEMA = "doc_id long, text string, id string, n string, output string"
TEXTS = {i: text for i, text in enumerate(
    ["", "a", "two\nlines\r\n", "é漢字 \U0001F600 é", "holds <P> itself", "<", "<P", "S><M", "\x00 \t", "x" * 70_000]
    + [f"text number {i} <S" for i in range(120)])}


def _expected(key: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{text[high:]}<P>{text[:low]}<M>{text[low:high]}"
    return len(text), "psm", low, high - low, f"<P>{text[:low]}<S>{text[high:]}<M>{text[low:high]}"


def test_cuts_and_round_trip(spark):
    """Null texts and ids, repeated ids, and other columns with the names of the result's."""
    texts = [*TEXTS.items(), (3, "another text under this id"), (500, None), (None, "no id")]
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i, text in texts], SCHEMA).repartition(3)
    found = fill_in_middle.rearrange(docs).withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form")))
    rows = found.collect()
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    order = lambda row: (str(row[0]), row[-1])
    assert sorted([tuple(r) for r in rows], key=order) == sorted(
        [(i, *_expected(i, text or ""), text or "") for i, text in texts], key=order)


def test_units_of_words_keep_words_whole(spark):
    docs = spark.createDataFrame([(i, f"some words in line {i} stay whole") for i in range(50)], "doc_id long, text string")
    for row in fill_in_middle.rearrange(docs, unit=r"\s*\S+", plain_percent=0).collect():
        assert row["n"] == 7
        whole = f"some words in line {row['doc_id']} stay whole"
        for cut in (row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]):
            assert cut in (0, len(whole)) or whole[cut] == " "


@settings(deadline=None)
@given(st.text(max_size=40), st.integers(1, 9))
def test_long_texts_are_matched_in_parts(text, part):
    assert fill_in_middle.unit_ends(match_units=part)(text) == list(range(1, len(text) + 1))
    words = r"\s*\S+"
    assert fill_in_middle.unit_ends(words, part)(text) == fill_in_middle.unit_ends(words)(text)


def test_text_beyond_its_units_stays_plain(spark):
    docs = spark.createDataFrame([(1, "ends in space ")], "doc_id long, text string")
    row = fill_in_middle.rearrange(docs, unit=r"\s*\S+", plain_percent=0).first()
    assert (row["n"], row["form"], row["output"]) == (None, "plain", "ends in space ")


@pytest.mark.parametrize("schema", [SCHEMA])
def test_empty_table(spark, schema):
    assert fill_in_middle.rearrange(spark.createDataFrame([], schema)).count() == 0
