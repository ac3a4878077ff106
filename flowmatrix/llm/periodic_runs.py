"""Stretches of a text that repeat the same words over and over.

Descending-LCP Kruskal: suffixes are sorted by their words, and neighbours in
that order are united from the longest common prefix down. Each class keeps its
positions in order. Where a union makes two positions neighbours whose distance
is at most the common prefix, the text repeats itself at that distance. The pair
that begins a run is always found so: a position of the class between the two
would give the run a shorter period.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowmatrix.llm.text_batches import text_chunks

Run = tuple[int, int, int]


def ranked(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the rows of one or two columns of small non-negative numbers."""
    joined = keys[0].astype(np.int64)
    for key in keys[1:]:
        joined = joined * (int(key.max(initial=0)) + 1) + key
    return np.unique(joined, return_inverse=True)[1]


def least_prefix(min_words: int, min_copies: int) -> int:
    """The least common prefix of a run's first two periods and what follows them."""
    return min(max(min_words, min_copies * period) - period for period in range(1, min_words + 1))


def repeated_starts(words: np.ndarray, texts: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` words seem to begin elsewhere in the same text too; none is missed."""
    ranks, reach = words, 1
    while reach < length and len(ranks):
        step = min(reach, length - reach)
        ranks = ranked(ranks[:-step], ranks[step:])
        reach += step
    groups = ranked(ranks, texts[:len(ranks)])
    return np.flatnonzero(np.bincount(groups)[groups] > 1) if len(groups) else groups


def sorted_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in order of their words, and the common prefix of each with the next."""
    levels = [ranked(words) + 1]  # level k ranks the next 2**k words; 0 stands for the end
    while len(np.unique(levels[-1][starts])) < len(starts):
        ahead = np.zeros_like(levels[-1])
        reach = 1 << (len(levels) - 1)
        ahead[:-reach] = levels[-1][reach:]
        levels.append(ranked(levels[-1], ahead) + 1)
    order = starts[np.argsort(levels[-1][starts])]
    left, right, prefix = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, len(order) - 1), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) + (1 << k) <= len(words))
        same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        for reached in (left, right, prefix):
            reached[same] += 1 << k
    return order, prefix


def find_runs(words: np.ndarray, starts: np.ndarray, min_words: int, min_copies: int) -> list[Run]:
    """start, length and period of every run of one text; ``starts`` holds at least each run's first two periods' starts."""
    order, prefixes = sorted_suffixes(words, starts)
    classes = {position: [position] for position in order.tolist()}
    found: dict[tuple[int, int], int] = {}
    useful = np.flatnonzero(prefixes >= least_prefix(min_words, min_copies))
    for i in useful[np.argsort(-prefixes[useful], kind="stable")].tolist():
        prefix, (small, large) = int(prefixes[i]), sorted((classes[int(order[i])], classes[int(order[i + 1])]), key=len)
        places = [bisect(large, position) for position in small]
        for position, place in zip(small, places):
            for other in large[max(0, place - 1):place + 1]:
                first, second = min(position, other), max(position, other)
                period, length = second - first, second - first + prefix
                begins = first == 0 or words[first - 1] != words[second - 1]
                if begins and length >= max(min_words, min_copies * period):
                    found[first, length] = min(period, found.get((first, length), period))
        for added, (position, place) in enumerate(zip(small, places)):
            large.insert(place + added, position)
            classes[position] = large
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[list[bytes]], min_words: int, min_copies: int) -> dict[int, list[Run]]:
    """Runs of each text that has any, by the text's place in the list."""
    every = list(chain.from_iterable(texts))
    number = {word: i for i, word in enumerate(every)}
    words = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
    edges = np.cumsum([0, *map(len, texts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    starts = repeated_starts(words, owner, least_prefix(min_words, min_copies))
    own = owner[starts]
    return {text: runs for text in np.unique(own).tolist()
            if (runs := find_runs(words[edges[text]:edges[text + 1]], starts[own == text] - edges[text], min_words, min_copies))}


def collapse_runs(docs: DataFrame, min_words: int = 24, min_copies: int = 3) -> DataFrame:
    """Find periodic runs of words and keep only the first period of each.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of
    characters without ASCII white space. A run has a smallest period, at least
    ``min_words`` words and ``min_copies`` periods, and cannot be extended.
    Returns one row for each input row, repeated rows included: doc_id, runs
    (structs of start, length and period in words, by start and period) and
    collapsed (the words left, joined by single spaces). Null and empty texts
    have no runs and collapse to an empty text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for rows, texts in text_chunks(batches):
            split = [text.split() for text in texts]
            found = runs_of_texts(split, min_words, min_copies)
            for text, runs in found.items():
                kept = np.ones(len(split[text]), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                split[text] = list(compress(split[text], kept.tolist()))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, ())] for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(runs, kind), pa.array([b" ".join(words).decode() for words in split], pa.string())],
                ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
