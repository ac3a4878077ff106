"""Periodic runs against a direct search; texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from flowmatrix.llm.periodic_runs import collapse_runs


def direct_runs(words: list[str], min_words: int, min_copies: int) -> list[tuple[int, int, int]]:
    """Tries every period at every place, the shortest first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        while start < len(words) - period:
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_copies * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def texts() -> list[str | None]:
    random = np.random.default_rng(5)
    made = [None, "", " \t\n", "a", "a " * 200, "a b " * 40 + "a", "ä\xa0b " * 30]
    for seed in range(150):
        words = random.choice(["a", "b", "c", "d"][:2 + seed % 3], 60).tolist()
        period, copies, at = (int(random.integers(1, n)) for n in (12, 9, 50))
        made.append(" ".join(words[:at] + words[at:at + period] * copies + words[at + period:] + words[:30]))
    return made


def test_runs_match_a_direct_search(spark):
    rows = [(i, text, "x") for i, text in enumerate(texts())] + [(4, "a " * 200, "y"), (None, "b c " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    for min_words, min_copies in ((24, 3), (6, 2), (7, 4)):
        expected = []
        for i, text, _ in rows:
            words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
            runs = direct_runs(words, min_words, min_copies)
            gone = {at for start, length, period in runs for at in range(start + period, start + length)}
            expected.append((i, runs, " ".join(w for at, w in enumerate(words) if at not in gone)))
        found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs, min_words, min_copies).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(runs) for _, runs, _ in expected) > 50
    assert collapse_runs(docs.limit(0)).count() == 0
