"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel compares words by the character triples they share, in order but
not necessarily side by side; wider triples weigh less. A word with inserted
or left-out characters so stays close to the insult it hides. Marks between
letters are left out, and letters set apart by white space are also read as
words. Landmark words (Nyström's method) turn the kernel into a linear function
of triples, which is how whole texts are scored: one table lookup for each triple.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatrix.llm.text_batches import TRAINING_BYTES, text_chunks

#: Code of characters that are left out before anything else, inside words too.
MARK = 255
#: Planes of Unicode from here on have no letters.
LAST_POINT = 0x3FFFF
#: Distances from a triple's first to its second and third character.
SHAPES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
#: Weight of a triple for each character that it spans beyond three.
DECAY = 0.5
LANDMARKS, TRAINING_WORDS, ROUNDS = 300, 6000, 3
#: Log-likelihood ratio from which a word counts as toxic by itself, beyond what chance gives any of a million words.
EVIDENCE = 14.0
#: Margin from which a word of a toxic text is taken as a further example.
SURE = 0.3
#: Letters set apart that are read as words at a time.
SPACED_BLOCK = 1 << 14


@cache
def character_codes() -> np.ndarray:
    """6-bit codes by code point: white space 0, letters a-z 1-26 (either case), digits 27, other letters 32-63; or MARK.

    Vowel signs count as letters; accents written as characters of their own are marks.
    """
    def code(c: str) -> int:
        low = c.lower()[0]
        if c <= " " or c.isspace():
            return 0
        if "a" <= low <= "z":
            return ord(low) - 96
        if c.isalnum() or unicodedata.category(c) in ("Mn", "Mc") and not unicodedata.combining(c):
            return 27 if c.isascii() else 32 + (ord(low) & 31)
        return MARK

    return np.array([code(chr(i)) for i in range(LAST_POINT + 1)], np.uint8)


def characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code point and code of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return points, character_codes()[np.minimum(points, LAST_POINT)]


def plain_words(text: bytes) -> list[str]:
    """The words of a text in lower case, without marks."""
    points, codes = characters(text.decode("utf-8", "replace"))
    return np.where(codes == 0, 32, points)[codes != MARK].astype("<u4").tobytes().decode("utf-32-le").lower().split()


def triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each shape: the triple that begins at each position, and its weight; 0 where white space lies inside.

    White space may begin or end a triple, which marks the start or end of a
    word. ``codes`` ends with four positions of white space that begin nothing.
    """
    n = len(codes) - 4
    wide = codes.astype(np.int32)
    inside = np.zeros((5, n), bool)
    for gap in range(2, 5):
        inside[gap] = inside[gap - 1] | (codes[gap - 1:gap - 1 + n] == 0)
    for middle, last in SHAPES:
        index = (wide[:n] << 12) | (wide[middle:middle + n] << 6) | wide[last:last + n]
        index[inside[last]] = 0
        yield index, DECAY ** (last - 2)


def word_codes(words: list[str]) -> np.ndarray:
    codes = characters(" " + " ".join(words) + "     ")[1]
    return codes[codes != MARK]


@dataclass
class ToxicWords:
    """A weight for each triple, how the words' margins make a text's score, and how long toxic words are."""

    table: np.ndarray
    bias: float
    text_weights: np.ndarray
    lengths: tuple[int, ...] = ()

    def margins(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margin of each word, and where its leading white space stands."""
        n = len(codes) - 4
        total = np.zeros(n, np.float32)
        for index, weight in triples(codes):
            total += self.table[index] * np.float32(weight)
        starts = np.flatnonzero((codes[:n] == 0) & (codes[1:n + 1] != 0))
        if not len(starts):
            return np.zeros(0, np.float32), starts
        lengths = np.diff(np.append(starts, n))
        return np.add.reduceat(total, starts) / np.sqrt(lengths) + np.float32(self.bias), starts

    def read_spaced(self, codes: np.ndarray, margins: np.ndarray, starts: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margins and starts of the words, with toxic words whose letters are set apart as one word each.

        In a row of single letters, every stretch as long as a toxic word is read
        as a word; of overlapping toxic ones the most toxic counts. ``edges`` tells
        where texts begin.
        """
        single = np.flatnonzero(codes[starts + 2] == 0)
        text = np.searchsorted(edges, starts[single], "right")
        row = np.cumsum(np.diff(single, prepend=-2) != 1) + text
        letters = codes[starts[single] + 1]
        best, size = np.zeros(len(single), np.float32), np.zeros(len(single), int)
        for length in self.lengths:
            if length > len(single):
                continue
            stretches = np.lib.stride_tricks.sliding_window_view(letters, length)
            whole = np.flatnonzero(row[:len(stretches)] == row[length - 1:])
            step = max(1, SPACED_BLOCK // length)
            for at in (whole[i:i + step] for i in range(0, len(whole), step)):
                words = np.pad(stretches[at], ((0, 0), (1, 0))).ravel()
                found, _ = self.margins(np.append(words, np.zeros(4, np.uint8)))
                better = found > best[at]
                best[at[better]], size[at[better]] = found[better], length
        free, kept = np.ones(len(single), bool), np.ones(len(starts), bool)
        toxic = np.flatnonzero(size)
        for i in toxic[np.argsort(-best[toxic], kind="stable")].tolist():
            if free[i:i + size[i]].all():
                free[i:i + size[i]] = False
                margins[single[i]] = best[i]
                kept[single[i] + 1:single[i] + size[i]] = False
        return margins[kept], starts[kept]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text: highest margin, toxic words by count and by share, and 1."""
        read = [t.decode("utf-8", "replace") for t in texts]
        codes = characters(" " + " ".join(read) + "     ")[1]
        kept = codes != MARK
        edges = np.concatenate([[0], np.cumsum(kept)])[np.cumsum([0, *(len(t) + 1 for t in read)])]
        codes = codes[kept]
        margins, starts = self.read_spaced(codes, *self.margins(codes), edges)
        first = np.searchsorted(starts, edges)
        hits = np.concatenate([[0.0], np.cumsum(margins > 0)])[first]
        count, words = np.diff(hits), np.diff(first)
        highest = np.full(len(texts), -1.0)
        filled = words > 0
        if filled.any():
            highest[filled] = np.maximum.reduceat(margins, first[:-1][filled])
        return np.stack([np.clip(highest, -1, 1.5), np.log1p(count), np.sqrt(count / np.maximum(words, 1)), np.ones(len(texts))], 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.text_weights))


def kernel_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, triple and weight of everything that the kernel sees in a list of words."""
    codes = word_codes(words)
    owner = np.cumsum((codes == 0)[:-4]) - 1
    parts = [(owner[index > 0], index[index > 0], np.full((index > 0).sum(), weight)) for index, weight in triples(codes)]
    word, triple, weight = (np.concatenate(x) for x in zip(*parts))
    keep = word < len(words)
    lengths = np.array([len(w) + 1 for w in words])
    return word[keep], triple[keep], (weight[keep] / np.sqrt(lengths[word[keep]]))


def train_words(toxic: Counter, clean: Counter, chosen: list[str]) -> tuple[np.ndarray, float]:
    """Weight of each triple and bias of a machine that tells the chosen toxic words from clean ones."""
    common = [w for w, _ in clean.most_common(TRAINING_WORDS // 2)]
    rest = sorted(clean.keys() - set(common), key=hash_order)[:TRAINING_WORDS // 2]
    negative = [w for w in common + rest if w not in set(chosen)]
    words = chosen + negative
    word, triple, weight = kernel_features(words)
    seen, column = np.unique(triple, return_inverse=True)
    marks = list(range(min(len(chosen), LANDMARKS // 2)))
    marks += list(range(len(chosen), len(words)))[:LANDMARKS - len(marks)]
    basis = np.zeros((len(marks), len(seen)))
    place = np.full(len(words), -1)
    place[marks] = np.arange(len(marks))
    is_mark = place[word] >= 0
    np.add.at(basis, (place[word[is_mark]], column[is_mark]), weight[is_mark])
    values, vectors = np.linalg.eigh(basis @ basis.T)
    good = values > 1e-6 * values.max()
    project = basis.T @ (vectors[:, good] / np.sqrt(values[good]))
    inputs = np.zeros((len(words), project.shape[1] + 1))
    for i in range(0, len(word), 1 << 12):
        np.add.at(inputs[:, :-1], word[i:i + (1 << 12)], weight[i:i + (1 << 12), None] * project[column[i:i + (1 << 12)]])
    inputs[:, -1] = 1
    signs = np.where(np.arange(len(words)) < len(chosen), 1.0, -1.0)
    cost = np.where(signs > 0, len(negative) / max(1, len(chosen)) / 4, 1.0)
    solution = np.zeros(inputs.shape[1])
    for _ in range(20):
        active = signs * (inputs @ solution) < 1
        a = inputs[active] * cost[active, None]
        solution = np.linalg.solve(inputs[active].T @ a + 0.1 * np.eye(len(solution)), a.T @ signs[active])
    table = np.zeros(1 << 18, np.float32)
    table[seen] = project @ solution[:-1]
    return table, float(solution[-1])


def hash_order(word: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(word.encode())


def train_toxicity(texts: list[bytes], toxic: list[bool]) -> ToxicWords:
    """Learn from labelled texts which words make them toxic.

    The first toxic words are those that toxic texts have far more often than
    others. Each further round adds, for every toxic text, its most toxic words
    under the machine so far, if clean texts hardly have them.
    """
    seen: dict[str, str] = {}
    sets = [{seen.setdefault(w, w) for w in plain_words(t)} for t in texts]
    counts = {True: Counter(), False: Counter()}
    for words, label in zip(sets, toxic):
        counts[label].update(words)
    number = Counter(toxic)
    share = number[True] / max(1, len(texts))

    def evidence(word: str) -> float:
        """Log-likelihood ratio for the word being more frequent in toxic texts."""
        t, c = counts[True][word], counts[False][word]
        found = t / (t + c)
        return t * log(found / share) + (c * log((1 - found) / (1 - share)) if c else 0.0) if found > share else 0.0

    chosen = sorted((w for w in counts[True] if evidence(w) > EVIDENCE), key=lambda w: (-counts[True][w], w))[:TRAINING_WORDS // 4]
    model = ToxicWords(np.zeros(1 << 18, np.float32), -1.0, np.array([0.0, 0.0, 0.0, -2.0]))
    if not chosen:
        return model
    for _ in range(ROUNDS):
        model.table, model.bias = train_words(counts[True], counts[False], chosen)
        more = set(chosen)
        for words, label in zip(sets, toxic):
            if label and words:
                own = sorted(words)
                margins, _ = model.margins(word_codes(own))
                more |= {own[i] for i in np.argsort(-margins)[:3] if margins[i] > SURE and evidence(own[i]) > EVIDENCE / 8}
        chosen = sorted(more, key=lambda w: (-counts[True][w], w))[:TRAINING_WORDS // 2]
    model.lengths = tuple(sorted({len(w) for w in chosen if len(w) > 2}))
    inputs = np.concatenate([model.features(texts[i:i + 100]) for i in range(0, len(texts), 100)])
    wanted = np.array(toxic, float)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-inputs @ model.text_weights))
        slope = inputs * (guess * (1 - guess))[:, None]
        step = np.linalg.solve(inputs.T @ slope + 0.05 * np.eye(4), inputs.T @ (wanted - guess) - 0.05 * model.text_weights)
        model.text_weights = model.text_weights + np.clip(step, -2, 2)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[list[bytes], list[bool]]:
    """At most ``limit`` labelled texts of at most TRAINING_BYTES, chosen by a hash of their id.

    A document with different labels counts as toxic.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    docs = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
    rows = docs.join(F.broadcast(labels), "doc_id").orderBy("doc_id", "text").limit(limit).collect()
    return [(r["text"] or "").encode() for r in rows], [r["toxic"] == 1 for r in rows]


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 4000) -> ToxicWords:
    """Train on at most ``limit`` documents of ``docs`` that ``labels`` (doc_id, toxic) covers."""
    return train_toxicity(*labelled_sample(docs, labels, limit))


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher is more toxic) to every row, from its whole text.

    ``docs`` needs ``text``; a column ``toxicity`` is replaced, all others stay.
    Null and empty texts get the score of a text without toxic words.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.score(texts))], [*rows.schema.names, "toxicity"])

    from pyspark.sql.types import DoubleType, StructType

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add("toxicity", DoubleType()))
