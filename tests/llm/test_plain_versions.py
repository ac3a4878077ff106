"""Corpus operators against plain versions that look at everything; all texts and numbers are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowmatrix.llm import chat_format, license_scan, near_duplicates, personal_data, quality_rules, source_mixing, toxicity

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def made_up(seed: int, parts: list[str], count: int, joint: str = " ") -> str:
    return joint.join(np.random.default_rng(seed).choice(parts, count))


def test_license_phrases_match_a_word_by_word_search(spark):
    parts = [*PHRASES, "Under THE", "mit license", "cc-by", "nc,", "apache", "license", "VERSION 2", "é", "2x", "word"]
    texts = [None, "", *(made_up(seed, parts, 25) for seed in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = []
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                if words[at:at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in hits]
        expected.append((i, len(words), len(hits), min(places, default=None), max(places, default=None), sorted({label for _, label in hits})))
    found = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.places, r.first_place, r.last_place, sorted(r.phrase_labels)) for r in found] == expected


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_comparing_all_pairs(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "one", "One"]
    for seed in range(25):
        base = made_up(seed, words, 400).split()
        for changes in (0, 1, 2, 5, 40):
            copy = list(base)
            for at in np.random.default_rng(changes).integers(0, 400, changes):
                copy[at] = "other"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle_words=4, max_bits=4).orderBy("doc_id").collect()
    assert [(r.fingerprint % (1 << 64), r.component_id) for r in found] == list(zip(prints, group))
    assert len(set(group)) < len(set(prints))  # some groups link different texts


@pytest.mark.parametrize("share, most", [(1.5, 2.0), (0.3, 2.0), (9.0, 2.0)])
def test_source_targets_match_plain_water_filling(spark, share, most):
    random = np.random.default_rng(8)
    sizes = {source: random.integers(0, 50, n).tolist() for source, n in (("a", 300), ("b", 40), ("c", 3), (None, 120), ("empty", 0))}
    sizes["empty"] = [0]
    weights = {source: float(1 + i % 3) for i, source in enumerate(sizes)}
    total = {source: sum(own) for source, own in sizes.items()}
    target, open_sources, left = {}, set(sizes), share * sum(total.values())
    while open_sources:  # give every open source its share; those above their cap keep the cap and leave
        whole = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / whole >= most * total[s]}
        target |= {s: most * total[s] if s in above else left * weights[s] / whole for s in (above or open_sources)}
        left -= sum(target[s] for s in above)
        open_sources = open_sources - above if above else set()
    rows = [(i, source, size, "x", "y", "z") for i, (source, size) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, of string, whole string, last string")
    named = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = source_mixing.mix_sources(docs, named, share, most)
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                         F.max("copies").alias("most"), F.first("of").alias("of")).collect():
        assert r.target == pytest.approx(target[r.source]) and abs(r.taken - r.target) <= 50 and r.most <= most and r.of == "x"


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    size = lambda s: len(re.sub("[^0-9]", "", s))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= size(s) <= 19 and luhn(re.sub("[^0-9]", "", s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= size(s) <= 15),
    }
    return [(m.start(), kind, m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_personal_data_patterns_match_plain_expressions(spark):
    parts = ["ann@example.org", "a@b", "x.y+z@mail.example.com.", "192.0.2.17", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+61 2 5550 1234", "+1", "(02)", "12", "é", "@", ".", "-", "\n", "+49.30.5550.99", "5555555555554444"]
    texts = [None, "", *(made_up(seed, parts, 12, joint) for seed in range(120) for joint in (" ", ""))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs)).orderBy("doc_id").collect()
    for r, text in zip(found, texts, strict=True):
        expected = plain_spans(text or "")
        assert sorted((s.start, s.kind, s.end) for s in r.pattern_spans) == sorted(expected), text
        assert set(expected) <= {(s.start, s.kind, s.end) for s in r.spans}


def plain_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_marks": len(re.findall(r"[#*$%&|<>!]+", text)), "n_capitals": len(re.findall("[A-Z]{2,}", text)),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}),
    }


def plain_ratios(m: dict[str, int]) -> dict[str, float]:
    words, lines = m["n_words"], m["n_lines"]
    over = lambda name, n: m[name] / n if n else 0.0
    return {"symbols_per_word": over("n_marks", words), "capital_words": over("n_capitals", words), "repeated_words": over("n_repeat_words", words),
            "repeated_lines": over("n_dup_lines", lines), "letters_per_word": over("word_chars", words)}


def test_quality_decisions_match_exact_binomial_cutoffs(spark):
    good = [f"w{i}" for i in range(400)] + ["é\n", "ONE", "a*b"]
    bad = [*good[::8], "BUY NOW", "$$$ !!!", "<<|>> #", "same line\n\nsame line\n"]
    rows = [(0, "en", None, 1), (1, None, "", 0)]
    for seed in range(2, 600):
        poor = seed % 5 == 0
        text = made_up(seed, bad[-30 - seed % 20:] if poor else good, 30 + seed % 150)
        rows.append((seed, ("en", "en", None, "few" if seed % 60 == 3 else "en")[seed % 4], text, int(not poor or seed % 50 == 0)))
    measures = {i: plain_measures(text) for i, _, text, _ in rows}
    strata = {lang for _, lang, _, quality in rows if quality == 1}
    limit, error = 0.5, 0.05
    rate, tests = limit / len(quality_rules.RULES), len(strata) * sum(map(len, quality_rules.RULES.values()))
    cutoffs = {}
    for stratum in strata:
        own = [plain_ratios(measures[i]) for i, lang, _, quality in rows if lang == stratum and quality == 1]
        for rule, cuts in quality_rules.RULES.items():
            for cut in cuts:
                rejected = sum(ratio[rule] > cut for ratio in own)
                chance = sum(comb(len(own), k) * rate ** k * (1 - rate) ** (len(own) - k) for k in range(rejected + 1))
                if rejected < len(own) * rate and chance <= error / tests:
                    cutoffs[stratum, rule] = cut
                    break
    docs = spark.createDataFrame([row[:3] for row in rows], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(row[0], row[3]) for row in rows], "doc_id long, quality int")
    found = {r.doc_id: r.asDict() for r in quality_rules.apply_quality_rules(docs, labels, limit=limit, error=error).collect()}
    assert len(found) == len(rows)
    by_cutoff = 0
    for i, lang, text, _ in rows:
        m = measures[i]
        assert {name: found[i][name] for name in m} == m, text
        failed = m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]
        above = any(ratio > cutoffs.get((lang, rule), float("inf")) for rule, ratio in plain_ratios(m).items())
        assert (found[i]["base_failed"], found[i]["kept"]) == (failed, not failed and not above), text
        by_cutoff += above and not failed
    assert by_cutoff and not any(stratum == "few" for stratum, _ in cutoffs)  # too few labels prove nothing


def test_subsequence_kernel_matches_counting_triples():
    words = ["a", "ab", "banana", "bananas", "bxaxnana", "anna", "zebra"]

    def triples(word: str) -> Counter:
        padded, counts = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i <= 4:
                counts[padded[i] + padded[j] + padded[k]] += 0.5 ** (k - i - 2) / (len(word) + 1) ** 0.5
        return counts

    word, triple, weight = toxicity.kernel_features(words)
    columns = np.unique(triple, return_inverse=True)[1]
    matrix = np.zeros((len(words), columns.max() + 1))
    np.add.at(matrix, (word, columns), weight)
    plain = [triples(w) for w in words]
    expected = [[sum(u[t] * v[t] for t in u) for v in plain] for u in plain]
    assert matrix @ matrix.T == pytest.approx(np.array(expected))


def test_conversations_come_back_turn_by_turn(spark):
    # made-up turns out of control strings and pieces of them
    parts = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<|im_start|>", "\\", "<", "[", "|end|>", "\n", "ok", "é", "$1"]
    roles = ["user", "assistant", "assistant", "system", "<|text|>", None]
    rows = [(talk, turn, roles[(talk * 7 + turn * turn) % 6], made_up(talk * 50 + turn, parts, turn, "") or None)
            for talk in range(60) for turn in range(talk % 9 + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    read = chat_format.format_conversations(turns).withColumn("read", chat_format.read_conversations(F.col("formatted"))).collect()
    assert len(read) == 60
    for r in read:
        own = [(role or "", text or "") for talk, _, role, text in rows if talk == r.conv_id]
        assert [tuple(t) for t in r.read] == own
        assert "".join(s.text for s in r.segments) == r.formatted
        loss = [re.sub(r"([<\[])\\(\\*)(?=\|turn\|>|\|text\|>|\|end\|>|\|im_start\|>|/?s>|/?INST\])", r"\1\2", s.text) for s in r.segments if s.loss]
        assert loss == [text for role, text in own if role == "assistant"]
        assert r.formatted.count("<|text|>") == len(own) and not re.search(r"</?s>|\[/?INST\]|<\|im_start\|>", r.formatted)
