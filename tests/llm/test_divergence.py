"""The source audit against plain arithmetic on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from dockcast.llm.divergence import audit_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, ranks):
    groups, documents = {}, {}
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= 3]
        sources = [s for at, s in groups if at == lang]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // size for t in kept}

        value = lambda p, q: (p - q) ** 2 // q
        p, q = {s: shares(groups[lang, s]) for s in sources}, shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            far = sorted((-sum(value(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            top = sorted((-value(p[s][t], q[t]), t.encode()) for t in kept if groups[lang, s][t] and p[s][t] > q[t])[:ranks]
            for part, found in (("pair", far), ("term", top)):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


def test_audit_equals_plain_arithmetic(spark):
    rng = random.Random(8)
    words = ["the", "The", "été", "Été", "naïve", "日本", "x1y", "don't"] + [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    rows = [(i, " ".join(rng.choice(words[rng.randrange(3):]) for _ in range(rng.randrange(40))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "ü", None])) for i in range(150)]
    rows += [(900, None, "en", "empty"), (901, "", "xx", "only"), (902, "lone words", "xx", "two"), (903, "12 34 !", None, "a"), rows[0], rows[0],
             (904, "the " * 50_000, "en", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, lang string, source string, term int")
    for ranks in (5, 200):  # a short list cuts through terms of equal value
        got = [tuple(r) for r in audit_sources(docs, ranks).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(rows, ranks)
    assert audit_sources(docs.limit(0)).count() == 0
