"""Divergence of sources against sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from themelens.llm.divergence import source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string, n int, share string"


def made_up_documents() -> list[tuple]:
    """Invented texts: one large source, small ones, sources without terms, and nulls."""
    random.seed(3)
    words = [*"the The of and über ÜBER naïve x-ray don't 漢字 a1b".split(), *(f"rare{chr(97 + k % 26)}" for k in range(40))]
    rows = []
    for k in range(240):
        source = "big" if k % 3 == 0 else f"s{k % 11}"
        text = " ".join(random.choices(words, weights=range(len(words), 0, -1), k=random.randint(0, 30)))
        rows.append((k, text, "en" if k % 5 else "de", source, "x", 1, "x"))
    return [*rows, (900, None, "en", "silent", "x", 1, "x"), (901, "12 34", "en", None, "x", 1, "x"),
            (902, "alone", None, "s1", "x", 1, "x"), (903, "alone", None, "s2", "x", 1, "x"),
            (904, "the " * 50_000, "en", "s1", "x", 1, "x"), rows[7]]


def expected_rows(docs: list[tuple], top: int) -> set[tuple]:
    groups, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda c: c[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang][source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // (total + len(kept)) for t in kept}
        of = {source: shares(counts) for source, counts in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        f = lambda p, q: (p - q) * (p - q) // q
        for source, own in of.items():
            pairs = [(-sum(f(own[t], of[o][t]) for t in kept), o.encode(), o) for o in of if o != source]
            terms = [(-f(own[t], whole[t]), t.encode(), t) for t in kept if sources[source][t] and own[t] > whole[t]]
            out |= {(lang, source, "pair", item, -v, k) for k, (v, _, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, source, "term", item, -v, k) for k, (v, _, item) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.mark.parametrize("entries, held", [(500_000, 500_000), (20, 10)])
def test_divergence_equals_sums_over_all_terms(spark, monkeypatch, entries, held):
    monkeypatch.setattr("themelens.llm.divergence.ENTRIES_PER_BLOCK", entries)
    monkeypatch.setattr("themelens.llm.divergence.HELD_TERMS", held)
    monkeypatch.setattr("themelens.llm.divergence.COMPARED", entries)
    docs = made_up_documents()
    found = source_divergence(spark.createDataFrame(docs, COLUMNS), top_terms=9).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_rows(docs, 9)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).collect() == []
