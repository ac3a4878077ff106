"""Personal data by patterns and a skip-chain conditional random field.

Patterns find well-formed addresses and numbers. The field labels every token
with a digit or an at sign: neighbouring tokens share a potential, and all
tokens of one document with the same digits or letters are linked to a node of
their own. Messages passed along all these links carry a label from where it is
plain to where it is not, such as a phone number that is written out in full
only once, however often and however far away it is repeated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from flowmatrix.llm.text_batches import TRAINING_BYTES, text_chunks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

_CANDIDATE = re.compile(r"[0-9@]")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s\"'#$%&*|!?;:,<>=\[\]]+")
#: Posterior probability from which the field's label becomes a span.
SURE = 0.9
#: Messages are passed until none changes by more than this.
STILL = 1e-6
#: Share of a new message that is taken over, and how it shrinks each time, so that messages that swing come to rest.
STEP, SHRINK = 0.5, 0.98


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(doubled)) % 10 == 0


def valid(kind: int, text: str, least_phone: int = 9) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == 0:
        return True
    if kind == 1:
        return text.count(".") == 3 and all(p.isdigit() and int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in text.split("."))
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else least_phone <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of the patterns: for each kind the leftmost that do not overlap; failed checks are dropped."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        first = at
        while first > end and (text[first - 1].isascii() and (text[first - 1].isalnum() or text[first - 1] in "._%+-")):
            first -= 1
        if first < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            spans.append((first, 0, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(spans)


@dataclass
class Tokens:
    """Tokens with a digit or an at sign, of several texts in a row."""

    text: list[int]
    spans: list[tuple[int, int]]
    features: list[list[str]]
    keys: list[str | None]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of side-by-side tokens; and for each token whose key its text repeats, the key's node and the token, by node."""
        near, places = [], {}
        for i, (text, key) in enumerate(zip(self.text, self.keys)):
            if i and self.text[i - 1] == text and self.spans[i][0] - self.spans[i - 1][1] <= 1:
                near.append((i - 1, i))
            if key:
                places.setdefault((text, key), []).append(i)
        repeated = (own for own in places.values() if len(own) > 1)
        far = [(node, i) for node, own in enumerate(repeated) for i in own]
        return np.array(near, int).reshape(-1, 2), np.array(far, int).reshape(-1, 2)


def tokens_of(texts: list[str]) -> Tokens:
    out = Tokens([], [], [], [])
    for number, text in enumerate(texts):
        if not _CANDIDATE.search(text):
            continue
        for m in _TOKEN.finditer(text):
            token = m[0].rstrip(".")
            if not _CANDIDATE.search(token):
                continue
            digits = re.sub(r"[^0-9]", "", token)
            shape = re.sub(r"[0-9]+", lambda d: str(min(len(d[0]), 20)), re.sub(r"[^\W\d_]+", "a", token))[:40]
            coarse = re.sub(r"[0-9]+", "9", shape)
            out.text.append(number)
            out.spans.append((m.start(), m.start() + len(token)))
            out.features.append([f"shape {shape}", f"coarse {coarse}", f"digits {min(len(digits), 20)}", f"check {len(digits) > 11 and luhn(digits[:20])}", "any"])
            out.keys.append(digits[-7:] if 7 <= len(digits) <= 15 and "@" not in token else token.lower() if len(token) > 5 else None)
    return out


@dataclass
class EntityField:
    """Potentials of the field; label 0 is no entity, and label k + 1 is KINDS[k]."""

    features: dict[str, int]
    weights: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def marginals(self, tokens: Tokens, fixed: np.ndarray) -> np.ndarray:
        """Label probabilities of each token by loopy message passing; ``fixed`` has known labels, or -1.

        A node has the labels that are known of its tokens. What is known takes no
        messages, so no number of doubtful repeats outvotes it.
        """
        own = np.array([sum((self.weights[self.features[f]] for f in fs if f in self.features), np.zeros(len(KINDS) + 1)) for fs in tokens.features])
        count = len(own)
        near, far = tokens.links()
        seen = np.zeros((count + (far[-1, 0] + 1 if len(far) else 0), own.shape[1]))
        seen[np.flatnonzero(fixed >= 0), fixed[fixed >= 0]] = 1
        far = far + [count, 0]
        np.add.at(seen, far[:, 0], seen[far[:, 1]])
        total = seen.sum(1, keepdims=True)
        own = np.concatenate([own, np.zeros((len(seen) - count, own.shape[1]))])
        own = np.where(total > 0, np.log(np.maximum(seen / np.maximum(total, 1), np.exp(-20))), own)
        source = np.concatenate([near[:, 0], near[:, 1], far[:, 0], far[:, 1]])
        target = np.concatenate([near[:, 1], near[:, 0], far[:, 1], far[:, 0]])
        edges = np.cumsum([0, len(near), len(near), len(far), len(far)])
        back = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in (1, 0, 3, 2)])
        tables = [np.exp(x) for x in (self.near, self.near.T, self.far, self.far)]
        takes = total[target] == 0
        messages, new, step, change = np.zeros((len(source), own.shape[1])), np.zeros((len(source), own.shape[1])), STEP, 1.0
        while True:
            belief = own.copy()
            np.add.at(belief, target, messages)
            if change <= STILL or not len(source):
                return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))[:count]
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            for i, table in enumerate(tables):
                new[edges[i]:edges[i + 1]] = sent[edges[i]:edges[i + 1]] @ table
            moved = step * (np.log(new / new.sum(1, keepdims=True)) * takes - messages)
            messages += moved
            change, step = np.abs(moved).max(), step * SHRINK


def covering(tokens: Tokens, spans: list[list[Span]]) -> np.ndarray:
    """The label of the pattern span that each token lies in, or 0."""
    labels = np.zeros(len(tokens.text), int)
    for i, (text, (start, end)) in enumerate(zip(tokens.text, tokens.spans)):
        for first, kind, last in spans[text]:
            if first < end and start < last:
                labels[i] = kind + 1
                break
            if first >= end:
                break
    return labels


def train_field(texts: list[str]) -> EntityField:
    """Learn the potentials piece by piece from texts labelled by the patterns."""
    tokens = tokens_of(texts)
    labels = covering(tokens, [pattern_spans(t) for t in texts])
    counts = Counter(f for fs in tokens.features for f in fs)
    features = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 3))}
    size = len(KINDS) + 1
    weights = np.zeros((len(features), size))
    if len(labels):
        rows = [(i, features[f]) for i, fs in enumerate(tokens.features) for f in fs if f in features]
        row, column = np.array(rows, int).reshape(-1, 2).T
        wanted, speed = np.eye(size)[labels], np.full_like(weights, 1e-6)
        for _ in range(150):
            score = np.zeros((len(labels), size))
            np.add.at(score, row, weights[column])
            error = wanted - np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True))
            slope = np.zeros_like(weights)
            np.add.at(slope, column, error[row])
            slope -= 0.1 * weights
            speed += slope ** 2
            weights += 0.5 * slope / np.sqrt(speed)

    def agreement(pairs: np.ndarray) -> np.ndarray:
        """Log of how much more often two labels meet than chance has it."""
        joint = np.full((size, size), 0.5) + 2 * np.eye(size)
        np.add.at(joint, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
        return np.log(joint * joint.sum() / joint.sum(1, keepdims=True) / joint.sum(0, keepdims=True))

    near, far = tokens.links()
    both = agreement(np.stack([far[:-1, 1], far[1:, 1]], 1)[far[:-1, 0] == far[1:, 0]])
    return EntityField(features, weights, agreement(near), (both + both.T) / 2)


def field_spans(field: EntityField, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the field adds to the known ones. Side-by-side tokens of one kind make one span, which has to pass the kind's check."""
    added: list[list[Span]] = [[] for _ in texts]
    tokens = tokens_of(texts)
    if not tokens.text:
        return added
    labels = covering(tokens, known)
    chance = field.marginals(tokens, np.where(labels > 0, labels, -1))
    best = np.where((chance.max(1) >= SURE) & (labels == 0), chance.argmax(1), 0)
    i = 0
    while i < len(best):
        j = i + 1
        if best[i]:
            kind, text, (start, end) = int(best[i]) - 1, tokens.text[i], tokens.spans[i]
            while kind == 3 and j < len(best) and best[j] == best[i] and tokens.text[j] == text and tokens.spans[j][0] - end <= 1:
                end = tokens.spans[j][1]
                j += 1
            found = texts[text][start:end]
            if valid(kind, found, least_phone=7) and ("@" in found) == (kind == 0):
                added[text].append((start, kind, end))
        i = j
    return added


def spans_of(field: EntityField, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """Sorted spans of the patterns alone, and of patterns and field together."""
    known = [pattern_spans(t) if _CANDIDATE.search(t) else [] for t in texts]
    return known, [sorted(a + b) for a, b in zip(known, field_spans(field, texts, known))]


def fit_personal_data(docs: DataFrame, limit: int = 4000) -> EntityField:
    """Train on at most ``limit`` different texts with a digit or an at sign, chosen by a hash of the text.

    Texts of more than TRAINING_BYTES are left out of the training only.
    The hashes decide first, so that only the chosen texts reach the driver.
    """
    texts = docs.select("text", F.xxhash64("text").alias("hash")).where(
        (F.octet_length("text") <= TRAINING_BYTES) & F.col("text").rlike("[0-9@]"))
    hashes = [r[0] for r in texts.select("hash").distinct().orderBy("hash").limit(limit).collect()]
    chosen = texts.where(F.col("hash") <= hashes[-1]).groupBy("hash").agg(F.min("text").alias("text")) if hashes else texts
    return train_field([r["text"] for r in chosen.orderBy("hash").collect()])


def find_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (patterns and field) to every row, from its whole text.

    ``docs`` needs ``text``; columns with the new names are replaced, all others
    stay. A span has start, kind and end, in characters, end exclusive; both
    arrays are sorted by start, then in the order of KINDS. Null and empty texts
    have none.
    """
    docs = docs.drop("pattern_spans", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def column(spans: list[list[Span]]) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        return pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in own] for own in spans], kind)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            known, every = spans_of(shared.value, [t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays([*rows.columns, column(known), column(every)], [*rows.schema.names, "pattern_spans", "spans"])

    span = StructType().add("start", LongType()).add("kind", StringType()).add("end", LongType())
    return docs.mapInArrow(find, StructType([*docs.schema.fields]).add("pattern_spans", ArrayType(span)).add("spans", ArrayType(span)))


def mask_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; overlapping spans are replaced together.

    All columns stay. Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            place = rows.schema.get_field_index("text")
            masked = []
            texts = [t.decode() for t in texts]
            for text, own, there in zip(texts, spans_of(shared.value, texts)[1], rows.column(place).is_valid().to_pylist()):
                parts, end = [], 0
                for start, kind, last in own:
                    if start >= end:
                        parts += [text[end:start], f"<{KINDS[kind]}>"]
                    end = max(end, last)
                masked.append("".join([*parts, text[end:]]) if there else None)
            yield rows.set_column(place, "text", pa.array(masked, pa.string()))

    return docs.mapInArrow(mask, docs.schema)
