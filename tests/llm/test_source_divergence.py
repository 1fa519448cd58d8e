"""Source differences against a plain calculation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shelfwatch.llm import source_divergence as module
from shelfwatch.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, block string"


def expected_rows(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, having, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        langs[lang or ""].update(words)
        having[lang or ""].update(set(words))
    terms = {lang: [t for t, n in found.items() if n >= min_docs] for lang, found in having.items()}

    def shares(count: Counter, kept: list[str]) -> dict[str, int]:
        total = sum(count[t] for t in kept)
        return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

    p = {group: shares(count, terms[group[0]]) for group, count in counts.items()}
    q = {lang: shares(count, terms[lang]) for lang, count in langs.items()}
    apart = lambda a, b: (a - b) ** 2 // (a + b)
    out = set()
    for lang, source in counts:
        own = p[lang, source]
        pairs = [(-sum(apart(own[t], p[lang, s][t]) for t in own), s) for g, s in counts if g == lang and s != source]
        marked = [(-apart(own[t], q[lang][t]), t) for t in own if counts[lang, source][t] and own[t] > q[lang][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(marked)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def made_up_documents() -> list[tuple]:
    """Random words, made up for the test, with null columns, repeated rows and one very long text."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdéßX", k=draw.randint(1, 3))) for _ in range(150)]
    rows = []
    for k in range(300):
        lang = draw.choice(["en", "de", None, ""])
        source = draw.choice(["s1", "s2", "s3", "S1", None, "é"])
        text = draw.choice([None, "", " 12_", *[draw.choice([" ", "-", "\n"]).join(draw.choices(words[len(source or ""):], k=40))] * 9])
        rows.append((k, text, lang, source, "clash", 1, "clash"))
    return [*rows, rows[7], rows[7], (1, "abc " * 300_000, "en", "s9", "", 0, ""), (2, "alone", "fr", "only", "", 0, ""), (3, None, "it", "a", "", 0, ""),
            (3, "no term", "it", "b", "", 0, "")]


def test_differences_match_a_plain_calculation(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = expected_rows(rows, 4, 5)
    assert {tuple(r) for r in source_divergence(docs, 4, 5).collect()} == expected
    monkeypatch.setattr(module, "BLOCK_TERMS", 20)  # pairs meet in several blocks
    found = [tuple(r) for r in source_divergence(docs, 4, 5).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_an_empty_table_has_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
