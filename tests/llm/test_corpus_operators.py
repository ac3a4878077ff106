"""Corpus operators against plain Python on small made-up texts, odd rows included.

Texts, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from flowmatrix.llm import (chat_format, license_scan, near_duplicates, personal_data, phrase_search, quality_rules,
                            repeated_passages, source_mixing, token_counts, toxicity)

TEXT = "doc_id long, text string, extra string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 4000)
    texts = [None, "", " \n", "word", "Zwölf Boxkämpfer", long, long, long[:9000] + " changed " + long[9000:], prose(2, 300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "word", "x"), (None, prose(2, 300), None)]
    return spark.createDataFrame(rows, TEXT)


def everywhere(docs):
    """The same rows, and none."""
    return docs, docs.limit(0)


def test_repeated_passages_match_plain_python(docs):
    length = 200
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    expected = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found, none = (repeated_passages.remove_repeats(d, length, spread=64) for d in everywhere(docs))
    assert sorted((r.n_bytes, r.n_removed, r.kept_sha256) for r in found.collect()) == sorted(expected)
    assert none.count() == 0


def test_near_duplicates_link_copies(docs):
    found = [(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()]
    groups = dict(found)
    assert len(found) == docs.count()
    assert groups[0] == groups[1] == groups[2] == 0 and groups[5] == groups[6] == groups[7] == 5
    assert groups[None] == groups[8] == 8 and groups[3] == 3
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 2, 4, 6])
def test_shards_miss_no_pair(monkeypatch, max_bits):
    monkeypatch.setattr(near_duplicates, "SHARD_SIZE", 20)
    random = np.random.default_rng(3)
    left = random.integers(0, 2 ** 64, 500, dtype=np.uint64)
    right = left.copy()
    for i in range(500):
        for bit in random.choice(64, max_bits, replace=False):
            right[i] ^= np.uint64(1 << int(bit))
    met = np.zeros(500, bool)
    for quarter, radius in enumerate(near_duplicates.quarter_radii(max_bits)):
        a, b = ((x >> np.uint64(16 * quarter) & np.uint64(65535)).astype(int) for x in (left, right))
        for _, homes, guests in near_duplicates.shard_routes(np.bincount(np.concatenate([a, b]), minlength=65536), radius, 0):
            there = lambda x: np.isin(x, homes) | np.isin(x, guests)
            met |= (np.isin(a, homes) & there(b)) | (np.isin(b, homes) & there(a))
    assert met.all()


@pytest.mark.parametrize("set_bytes", [phrase_search.MAX_ITEM_BYTES, 20])
def test_phrases_match_plain_python(monkeypatch, spark, docs, set_bytes):
    monkeypatch.setattr(phrase_search, "MAX_ITEM_BYTES", set_bytes)
    long = prose(1, 4000)
    items = spark.createDataFrame([(1, " ".join(long.split()[50:75])), (2, "BOXKäMPFER"), (3, None), (None, "word"),
                                   (4, " ".join(long.split()[60:90]))], "item_id long, text string")
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for size in (10, 2):
        phrases = {}
        for item in items.collect():
            words = split(item.text)
            step = min(size, len(words))
            for i in range(len(words) - step + 1 if step else 0):
                phrases.setdefault(tuple(words[i:i + step]), set()).add(item.item_id)
        for r in phrase_search.find_phrases(docs, items, size).collect():
            words, hit, named = split(r.text), set(), set()
            for step in {len(p) for p in phrases}:
                for i in range(len(words) - step + 1):
                    if (which := phrases.get(tuple(words[i:i + step]))) is not None:
                        hit |= set(range(i, i + step))
                        named |= which
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(str(n) for n in named if n is not None))
    assert phrase_search.find_phrases(docs.limit(0), items).count() == 0


def test_licenses(spark):
    rows = [(1, "Released under the MIT License. under the mit license", None), (2, "GNU General Public License, version 3.", None),
            (3, None, None), (3, "under the permit license", None)]
    found = sorted((r.doc_id, r.n_words, r.places, r.first_place, r.last_place, r.labels) for r in
                   license_scan.scan_licenses(spark.createDataFrame(rows, TEXT)).collect())
    assert found[0] == (1, 9, 2, 1, 5, ["mit"]) and found[1] == (2, 6, 0, None, None, ["gpl-3"])
    assert [f[1:3] + f[5:] for f in found[2:]] == [(0, 0, []), (4, 0, [])]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "a" if i % 3 else None, 10 + i % 7) for i in range(6000)] + [(9001, "b", 50), (9002, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0), (None, 2.0), ("b", 9.0), ("c", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights)
    by_source = mixed.groupBy("source").agg({"target": "max", "source_size": "max"}).collect()
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += (r["size"] or 0) * r.copies
        assert r.copies <= 2
    total = sum(r[2] or 0 for r in rows)
    assert sum(r["max(target)"] for r in by_source) == pytest.approx(1.5 * total)
    assert all(abs(taken[r.source] - r["max(target)"]) <= 50 for r in by_source)
    assert source_mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_quality_measures_and_exact_bound(spark, docs):
    for r in quality_rules.text_measures(docs.withColumn("whole", docs.text)).collect():
        words = re.findall(r"[^ \t-\r]+", r.whole or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(inside))
    from pyspark.sql import functions as F
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(2).cast("long"), F.lit(100).cast("long"), 0.05)).first()[0]
    assert tail == pytest.approx(0.11826, abs=1e-4)


def test_personal_data_keeps_patterns_and_splits_joined_numbers():
    card = "4465758382889437"
    field = personal_data.train_field([f"pay {card} now and {i}" for i in range(40)] + ["call +1 (017) 555-7713 or a.b@c.example"] * 20)
    text = f"two {card} {card} end x@y.example 300.1.1.1 10.0.0.1"
    known, every = personal_data.spans_of(field, [text, ""])
    assert [(k, text[a:b]) for a, k, b in known[0]] == [(0, "x@y.example"), (1, "10.0.0.1")] and known[1] == []
    assert set(known[0]) <= set(every[0]) and [text[a:b] for a, k, b in every[0] if k == 2] == [card, card]


@pytest.mark.parametrize("repeats", [1, 5, 60, 2000])
def test_every_repeat_of_a_known_number_is_found(repeats):
    # a field to which a token's shape says next to nothing, and rather no than yes
    field = personal_data.EntityField({"any": 0}, np.array([[0.5, 0, 0, 0, 0]]), np.zeros((5, 5)), 5 * np.eye(5))
    again = " then 555-7713 again" * repeats
    known, every = personal_data.spans_of(field, [again + " call +1 (017) 555-7713 now" + again, again])
    assert len(known[0]) == 1 and len(every[0]) == 1 + 2 * repeats
    assert every[1] == []


def test_toxicity_learns_words_and_their_disguises(spark):
    texts = [(prose(i, 40) + (" blorghead " if i % 4 == 0 else " ") + prose(i + 999, 40)).encode() for i in range(400)]
    model = toxicity.train_toxicity(texts[:300], [i % 4 == 0 for i in range(300)])
    guess = model.score(texts[300:]) >= 0.5
    assert (guess == [i % 4 == 0 for i in range(300, 400)]).mean() > 0.95
    assert model.score([b"w1 w2 b.l.o.r.g.h.e.a.d w3"])[0] > model.score([b"w1 w2 w3 w4"])[0]
    rows = spark.createDataFrame([(1, None, "x"), (2, "", None)], TEXT)
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_toxicity(rows, model).collect())


def test_toxic_words_with_their_letters_set_apart():
    texts = [(prose(i, 40) + (" blorghead " if i % 4 == 0 else " ") + prose(i + 999, 40)).encode() for i in range(400)]
    model = toxicity.train_toxicity(texts[:300], [i % 4 == 0 for i in range(300)])
    toxic, clean = texts[300::4], [t for i, t in enumerate(texts[300:]) if i % 4]
    assert (model.score(clean) < 0.5).mean() > 0.95
    for between in (" ", "\n ", " - ", "·", "\u200b", "\u00a0", " • "):
        apart = between.join("blorghead").encode()
        assert (model.score([t.replace(b"blorghead", apart) for t in toxic]) >= 0.5).mean() > 0.95
        assert (model.score([t.replace(b"blorghead", b"a b " + apart + b" c") for t in toxic]) >= 0.5).mean() > 0.95
    assert (model.score([b"w1 w2 b l o r", b"g h e a d w3 w4"]) < 0.5).all()


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "</s>[INST] hi <\\|end|> <|end|>"), (1, 1, "assistant", "a"), (1, 1, "assistant", "b"), (1, None, None, None)]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    from pyspark.sql import functions as F
    read = out.select(chat_format.read_conversations(F.col("formatted")).alias("t"), "formatted", "segments").first()
    assert [tuple(t) for t in read.t] == [("user", rows[0][3]), ("assistant", "a"), ("assistant", "b"), ("", "")]
    assert "[INST]" not in read.formatted and [s.text for s in read.segments if s.loss] == ["a", "b"]


def test_token_counts_match_the_tokenizer(docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = token_counts.load_tokenizer(content)
    odd = ["<|endoftext|> a", "it's  'S\r\n\n ½ ٣ x²", (docs.collect()[5].text)]
    counter = token_counts.PieceCounter(content, token_counts.whole_tokens(content))
    assert counter.count(odd) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in odd]
