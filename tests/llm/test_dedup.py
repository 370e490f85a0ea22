"""Deduplication and joins against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dockcast.llm.decontaminate import find_leaks
from dockcast.llm.ngram_join import near_duplicate_groups
from dockcast.llm.suffix_dedup import common_prefixes, remove_earlier_strings, suffix_array, without_earlier_strings
from dockcast.llm.window_dedup import remove_repeated_windows

SCHEMA = "doc_id bigint, text string, component int, __text string"


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: random words, copies, edited copies, shared passages, and odd ones."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    base, passage, long = text(120), text(45), text(9000)
    rows = [base, base, base + " end", "  " + base.replace(" ", "\n\n") + "\t", text(60) + " " + passage + " " + text(20),
            passage + " " + text(80), passage, None, "", " \n ", "one", "one", "ONE", "Two words", "two words", "é" * 300,
            "la " * 200, long, long[: len(long) // 2], text(34), text(35), text(36)]
    for _ in range(12):
        edited = base.split()
        for _ in range(pick.randint(1, 6)):
            edited[pick.randrange(len(edited))] = pick.choice(vocabulary)
        rows.append(" ".join(edited))
    return list(enumerate(rows)) + [(None, base)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts") / "docs")
    spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_repeated_windows_go_everywhere(docs, texts):
    count = Counter(tuple(w[i:i + 35]) for w in (_words(t) for _, t in texts) for i in range(len(w) - 34))
    want = []
    for i, t in texts:
        words, gone = _words(t), set()
        for k in range(len(words) - 34):
            if count[tuple(words[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_windows(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_earlier_strings_go(docs, texts):
    seen, want = set(), []
    for i, t in sorted(texts, key=lambda r: (r[0] is None, r[0])):
        data, gone = (t or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        want.append((i, len(data), bytes(c for k, c in enumerate(data) if k not in gone)))
    got = [(r.doc_id, r.n_bytes, bytes(r.kept_bytes)) for r in remove_earlier_strings(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    cut = without_earlier_strings(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)


def test_near_duplicate_groups(docs, texts):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := _words(low(t))) else set()
            for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicate_groups(docs).collect()}
    assert got.pop(None) == (None, None)
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_suffix_array_and_common_prefixes():
    text = np.frombuffer(b"banana bandana " * 20 + b"ban\x00ana", np.uint8)
    raw = text.tobytes()
    order = suffix_array(text, 512)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = common_prefixes(text, order)
    for k in range(1, len(order)):
        a, b = raw[order[k - 1]:], raw[order[k]:]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_benchmark_passages_are_found(spark, docs, texts):
    passage = texts[6][1]
    items = spark.createDataFrame([(1, passage), (2, "never seen " * 9), (3, None), (4, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, items).collect()}
    assert found == {(4, 1): 1.0, (5, 1): 1.0, (6, 1): 1.0}


def _similarity(a: list[str], b: list[str]) -> float:
    """Weighted Jaccard similarity of the shingles of five words."""
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) for w in (a, b))
    return (x & y).total() / (x | y).total()


def test_cut_and_edited_passages_are_found(spark):
    # Made-up passages of random words: changed at their edges, with words put in, repeated, or at the end of a document.
    pick = random.Random(5)
    words = lambda n: ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]
    items = [words(n) for n in (30, 60, 100)] + [words(3) * 12]
    texts = []
    for item in items:
        for cut in range(0, 9):
            head = pick.randint(0, cut)
            core = item[head:len(item) - (cut - head)]
            middle = len(core) // 2
            texts += [words(20) + core + words(20), words(9) + core, core[:middle] + words(cut) + core[middle:] + words(9)]
    want = {}
    for d, text in enumerate(texts):
        i = d // 27
        best = max(_similarity(text[s:s + len(items[i])], items[i]) for s in range(max(len(text) - 4, 1)))
        if best >= 0.75:
            want[d, i] = best
    frame = lambda rows, name: spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(rows)], f"{name} bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert found == want


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    for operator in (remove_repeated_windows, remove_earlier_strings, near_duplicate_groups):
        assert operator(none).count() == 0
    assert find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
