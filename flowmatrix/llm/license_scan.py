"""License scans by diagonal voting.

Every run of three words of the corpus is joined with the runs of the license
templates. A match votes for the diagonal that tells how far the text is
shifted against the template. Neighbouring diagonals, between which words were
added or left out, merge into one span, which counts if enough of the template
was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix.llm.tables import first_row_number
from flowmatrix.llm.text_batches import gram_hashes, text_chunks, words_of

GRAM_WORDS = 3
#: Phrases that name a license by themselves, with its label; only the exact words count.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: License statements, with their labels; a span may differ from them in some words.
STATEMENTS = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
        "released under the terms of the MIT license",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ],
    "mpl-2": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["licensed under a Creative Commons Attribution NonCommercial 4.0 International License"],
}
#: Share of a statement's word runs that a span must show.
LEAST_SHARE = 0.7
#: Diagonals of one template so few words apart belong to one span.
NEAR_DIAGONALS = 3
#: Marks the one row by which a document without any match stays in the result.
DOCUMENT = 0


def template_rows(phrases: dict[str, str], statements: dict[str, list[str]]) -> list[tuple]:
    """gram, template, offset, grams, exact and label for every word run of the templates."""
    rows = [(DOCUMENT, -1, 0, 0, False, None)]
    templates = [(p, label, True) for p, label in phrases.items()]
    templates += [(s, label, False) for label, texts in statements.items() for s in texts]
    for number, (text, label, exact) in enumerate(templates):
        grams = gram_hashes(words_of([text.encode()]).hashes, GRAM_WORDS).astype(np.int64).tolist()
        if not 0 < len(grams) <= 64:
            raise ValueError(f"a template needs {GRAM_WORDS} to {GRAM_WORDS + 63} words: {text!r}")
        rows += [(gram, number, offset, len(grams), exact, label) for offset, gram in enumerate(grams)]
    return rows


def word_runs(docs: DataFrame) -> DataFrame:
    """row (a number for each input row), doc_id, gram and position of all runs of three words.

    One more row per document has the gram DOCUMENT and its number of words as position.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = first_row_number()
        for rows, texts in text_chunks(batches):
            words = words_of(texts)
            grams = gram_hashes(words.hashes, GRAM_WORDS)
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            start = np.arange(len(grams))
            within = text[:len(grams)] == text[GRAM_WORDS - 1:]
            owner = np.concatenate([text[:len(grams)][within], np.arange(len(texts))])
            gram = np.concatenate([grams[within].astype(np.int64), np.full(len(texts), DOCUMENT)])
            position = np.concatenate([(start - words.first[text[:len(grams)]])[within], np.diff(words.first)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + owner), rows.column(0).take(pa.array(owner)), pa.array(gram), pa.array(position)],
                ["row", "doc_id", "gram", "position"])
            row += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(runs, f"row long, doc_id {kind}, gram long, position long")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, list[str]] = STATEMENTS) -> DataFrame:
    """Licenses named or quoted in every whole text.

    ``docs`` needs doc_id and text. Returns one row per input row, repeated rows
    included: doc_id, n_words, places (how often an exact phrase stands there),
    first_place and last_place (its first word, from 0; null without one),
    phrase_labels and labels (distinct, sorted arrays; labels has those of
    phrases and statements) and score (share of the best span's template that was
    found, 0 without any). Null and empty texts have no words. The templates are
    small constants, so they are broadcast.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        template_rows(phrases, statements), "gram long, template int, offset long, grams long, exact boolean, label string")
    votes = (word_runs(docs).join(F.broadcast(templates), "gram")
             .groupBy("row", "doc_id", "template", "grams", "exact", "label", (F.col("position") - F.col("offset")).alias("diagonal"))
             .agg(F.expr("bit_or(shiftleft(1L, int(offset)))").alias("votes")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(NEAR_DIAGONALS)
    spans = (votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order))
             .groupBy("row", "doc_id", "template", "grams", "exact", "label", "span")
             .agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("votes")).alias("votes")))
    document = F.col("template") == -1
    share = F.try_divide("votes", "grams")
    phrase = F.col("exact") & (F.col("votes") == F.col("grams"))
    found = ~document & (phrase | (~F.col("exact") & (share >= LEAST_SHARE)))
    labels = lambda which: F.sort_array(F.collect_set(F.when(which, F.col("label"))))
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(document, F.col("start"))).alias("n_words"),
        F.count_if(phrase).alias("places"),
        F.min(F.when(phrase, F.col("start"))).alias("first_place"),
        F.max(F.when(phrase, F.col("start"))).alias("last_place"),
        labels(phrase).alias("phrase_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score")).drop("row")
