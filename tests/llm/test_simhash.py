"""SimHash groups against all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import xxhash

from tavola.llm import simhash
from tavola.llm.simhash import anchors, fingerprint, simhash_groups

SCHEMA = "doc_id long, text string, component string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(monkeypatch):
    pick = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É a b c d"] + [" ".join(pick.choices("ab Cd ef\tG é".split(" "), k=n)) for n in range(3, 60)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "BLOCK", 5)
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_close_fingerprints_meet_at_a_home_anchor():
    pick = np.random.default_rng(2)
    prints = pick.integers(0, 2**64, 500, np.uint64)
    near = prints ^ (np.uint64(1) << pick.integers(0, 64, 500, np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 500, np.uint64))
    homes = anchors(prints, 0)
    assert homes[0].tolist() == list(range(500))
    listed = set(zip(*map(np.ndarray.tolist, anchors(near, 2)), strict=True))
    assert all(pair in listed for pair in zip(*map(np.ndarray.tolist, homes), strict=True))


def test_groups_match_all_pairs(spark):
    pick = random.Random(5)
    texts = [None, "", " ", "one", "One", "x " * 400_000]
    for _ in range(25):
        base = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.randint(3, 300))]
        for changes in (0, 1, 2, 3):
            copy = list(base)
            for at in pick.sample(range(len(copy)), changes):
                copy[at] = str(pick.random())
            texts.append(" ".join(copy))
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = [(n, t, "clash") for n, t in enumerate(texts)]
    got = simhash_groups(spark.createDataFrame([*rows, rows[7]], SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == sorted((n, f"{prints[n]:016x}", group[n]) for n in [*range(len(texts)), 7])


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
