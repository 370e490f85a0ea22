"""MinHash near duplicates against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from dockcast.llm import minhash


def _groups(rows, width, percent):
    """Smallest id reached over links, comparing all pairs of whole sets."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_groups_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "one two"), (904, "ONE two"), (905, "one")]
    base = [f"w{rng.randrange(300)}" for _ in range(120)]
    for i in range(40):  # edited copies at all similarities, chains among them
        base[rng.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(base)))
    rows += [(100 + i, " ".join(f"w{rng.randrange(300)}" for _ in range(60))) for i in range(20)]
    rows += [(200, " ".join(base * 40)), (201, " ".join(base * 40) + " end")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows] + [(None, "one two", 1)], "doc_id int, text string, component int")
    docs.write.parquet(str(tmp_path / "docs"))
    got = minhash.near_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component) for r in got if r.doc_id is not None} == _groups(rows, 4, 80)
    assert all(r.kept == (r.component == r.doc_id) for r in got if r.doc_id is not None)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_bands_are_compared_in_blocks(spark, monkeypatch):
    """Cutting a band into blocks finds the same pairs."""
    monkeypatch.setattr(minhash, "BLOCK", 3)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(30):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(60)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in got} == _groups(rows, 4, 80)


def test_estimate_is_near_the_similarity(spark):
    """Signatures of sets that share 70 of 100 elements say about 0.7, whatever fields agree by chance."""
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(30):
        keys = rng.integers(0, 1 << 63, 100, dtype=np.uint64)
        both = np.concatenate([np.sort(keys[:85]), np.sort(keys[15:])])
        packed = minhash.pack_bits(minhash.minima(both, np.array([0, 85]))).view(np.int64)
        estimates.append(tuple(map(lambda x: x.tolist(), packed)))
    rows = spark.createDataFrame(estimates, "a array<bigint>, b array<bigint>").select(minhash.estimate(F.col("a"), F.col("b")).alias("e"), "a")
    assert abs(rows.agg(F.avg("e")).first()[0] - 0.7) < 0.03
    assert rows.select(minhash.estimate(F.col("a"), F.col("a"))).first()[0] == 1
