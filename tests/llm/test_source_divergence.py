"""Source comparison against a plain version over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

from linkpulse.llm import source_divergence

SCHEMA = "doc_id bigint, text string, source string, lang string, term string, id int"


def plain_comparison(rows, min_docs, top):
    docs = defaultdict(list)
    for _, text, source, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        docs[lang or ""].append((source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)))
    out = set()
    for lang, held in docs.items():
        found = Counter(t for _, terms in held for t in set(terms))
        kept = {t for t, n in found.items() if n >= min_docs}
        uses = defaultdict(Counter)
        for source, terms in held:
            uses[source].update(t for t in terms if t in kept)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept}
        shares = {s: share(c) for s, c in uses.items()}
        whole = share(sum(uses.values(), Counter()))
        between = lambda p, q: (p - q) ** 2 // q
        for a, p in shares.items():
            pairs = [(b, sum(between(p[t], q[t]) for t in kept)) for b, q in shares.items() if b != a]
            terms = [(t, between(p[t], whole[t])) for t in kept if uses[a][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, a, part, item, value, r) for r, (item, value) in enumerate(ranked, 1) if part == "pair" or r <= top}
    return out


def compared(spark, rows, *limits):
    found = source_divergence.compare_sources(spark.createDataFrame(rows, SCHEMA), *limits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_comparison_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "_PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(source_divergence, "_HELD_TERMS", 300)
    rng = random.Random(5)
    words = [rng.choice(["a", "É", "漢", "Zeta", "b"]) * rng.randint(1, 4) for _ in range(30)] + ["x'y", "_q_", "\u0085k", "�z"]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "en", None, "de", ""]), rng.choice(["s1", "s1", "s1", "s2", None, "", "Ä"])
        text = " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 25)))
        rows.append((i, text, source, lang, "t", 1))
    rows += [rows[3]] * 40 + [(1, None, "silent", "en", None, None), (None, "once only", "s1", "xx", None, None), (2, "", "s2", "xx", None, None)]
    rows.append((7, "Zeta " * 50_000 + "b", "long", "en", None, None))
    assert compared(spark, rows, 3, 5) == plain_comparison(rows, 3, 5)


def test_empty_table_and_single_source(spark):
    assert compared(spark, []) == set()
    rows = [(i, "one two", "only", "en", None, None) for i in range(3)]
    assert compared(spark, rows) == set()  # no other source, and no term stands out from the whole
