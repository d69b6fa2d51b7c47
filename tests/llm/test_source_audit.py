"""The source audit against counts by a regular expression. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from venturelens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))


def _expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    documents, counts = Counter(), defaultdict(Counter)
    for text, lang, source in rows:
        documents.update((lang or "", term) for term in set(_terms(text)))
        counts[lang or "", source or ""].update(_terms(text))
    out = set()
    for lang in {lang for lang, _ in counts}:
        sources = [source for own, source in counts if own == lang]
        kept = [term for (own, term), n in documents.items() if own == lang and n >= least]

        def shares(count: dict[str, int]) -> dict[str, int]:
            n = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (n + 2 * len(kept)) for term in kept}

        own = {source: shares(counts[lang, source]) for source in sources}
        whole = shares(sum((counts[lang, source] for source in sources), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], own[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_audit(spark):
    """Nulls in every column, empty texts, a source without terms, a language without kept terms, ties and a long text."""
    rng = random.Random(3)
    vocabulary = [*"abcdefgh", "É", "é", "Ab", "longer", "longerword", "longerwords", "漢字", "über-all", "x1y"]
    rows = [(" ".join(rng.choices(vocabulary[i % 4:], k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "é", None])) for i in range(200)]
    rows += [(None, "en", "silent"), ("", "en", "silent"), ("once", "fr", "a"), ("", "fr", "b"), (None, None, None),
             ("long text " * 20_000, "en", "s1"), ("w" * 100_000, "en", "s1")]
    docs = spark.createDataFrame([(None, *row, "x", "y") for row in rows], SCHEMA).repartition(3)
    found = [tuple(row) for row in source_audit.audit(docs, least_documents=5, top=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(rows, 5, 4)


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(deadline=None)
@given(st.lists(st.text(alphabet="aAbé .", max_size=40), min_size=1, max_size=6))
def test_pointers_are_equal_exactly_for_equal_terms(texts):
    data = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, data)])
    whole = np.frombuffer(b"".join(data), np.uint8)
    start, end = source_audit.pointers(whole, offsets)
    terms = [bytes(whole[a:b]).decode() for a, b in zip(start, end)]
    assert terms == [term for text in texts for term in TERM.findall(text)]
    runs = source_audit.sort_pointers(whole, start, end)
    assert len(set(zip(terms, runs))) == len(set(terms)) == len(set(runs))
