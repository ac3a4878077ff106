"""The heaviest items of each group, in memory that does not grow with the data.

A summary keeps a fixed number of counters for each group. When there are more, the
largest counter that has to go is subtracted from all of them, and what was
subtracted is added up. Every subtraction takes its amount from more counters than
the summary keeps, so all of them together are at most the group's total divided
by that number. Summaries are merged by adding them and subtracting again, which
keeps the same bound. Tasks summarise their own rows first; the summaries of a group
then meet in one task, which reads them one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

#: Counters for each group; an estimate is off by at most one part in so many of the group's total.
COUNTERS = 4096
#: A task passes its summaries on and starts afresh when it holds more rows than this many full summaries.
HELD_SUMMARIES = 16

# ``item`` is false for the one row of a group that has its total and what was subtracted.
STATE = (("item", BooleanType()), ("weight", LongType()), ("lost", LongType()), ("total", LongType()))


def _codes(columns: list[pa.ChunkedArray]) -> np.ndarray:
    """A number for each row, the same for rows with the same values."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        own = column.combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        codes = np.unique(codes * (int(own.max(initial=0)) + 1) + own, return_inverse=True)[1]
    return codes


def _table(batch: pa.RecordBatch) -> pa.Table:
    """The batch with columns that may all be null, so that it goes with condensed tables."""
    return pa.Table.from_batches([batch]).cast(pa.schema([field.with_nullable(True) for field in batch.schema]))


def condense(rows: pa.Table, keys: Sequence[str], items: Sequence[str], counters: int) -> tuple[pa.Table, np.ndarray]:
    """At most ``counters`` items and one total for each group, and the group number of each row.

    Groups keep the order of their first rows.
    """
    names = [*keys, *items, "item"]
    rows = rows.group_by(names, use_threads=False).aggregate([(c, "sum") for c in ("weight", "lost", "total")])
    rows = rows.rename_columns([c.removesuffix("_sum") for c in rows.column_names])
    group = _codes([rows[k] for k in keys])
    weight, item = rows["weight"].to_numpy().copy(), rows["item"].to_numpy()
    totals, lost = (np.zeros(group.max(initial=-1) + 1, np.int64) for _ in range(2))
    np.add.at(totals, group, rows["total"].to_numpy())
    np.add.at(lost, group, rows["lost"].to_numpy())
    for full in np.flatnonzero(np.bincount(group[item]) > counters):
        own = np.flatnonzero((group == full) & item)
        cut = np.partition(weight[own], -counters - 1)[-counters - 1]
        weight[own] -= cut
        lost[full] += cut
        item = item & ((group != full) | (weight > 0))
    first = np.unique(group, return_index=True)[1]
    place = np.concatenate([np.flatnonzero(item), first])
    is_item = np.arange(len(place)) < len(place) - len(first)
    at = group[place]
    table = rows.select([*keys, *items]).take(pa.array(place))
    for name in items:
        kept = pa.array(np.where(is_item, np.arange(len(place)), -1), mask=~is_item)
        table = table.set_column(table.schema.get_field_index(name), name, table[name].take(kept))
    for name, values in (("item", is_item), ("weight", np.where(is_item, weight[place], 0)),
                         ("lost", np.where(is_item, 0, lost[at])), ("total", np.where(is_item, 0, totals[at]))):
        table = table.append_column(name, pa.array(values))
    order = np.argsort(first[at], kind="stable")
    return table.take(pa.array(order)), at[order]


def frequent_items(rows: DataFrame, keys: Sequence[str], items: Sequence[str], weight: str, counters: int = COUNTERS) -> DataFrame:
    """The heaviest items of each group with bounds of their summed weight.

    ``weight`` must not be negative; null counts as 0. Returns the keys, the items,
    at_least and at_most (between which the true sum lies), and total, the
    group's whole weight. at_most - at_least is the same for all items of a group
    and at most total / ``counters``; items up to that sum may be missing. Groups with no
    more than ``counters`` items are exact and complete. Null keys and items are values.
    """
    names = [*keys, *items]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(_table(batch))
            if sum(map(len, held)) > 2 * HELD_SUMMARIES * counters:
                table, _ = condense(pa.concat_tables(held), keys, items, counters)
                held = [table]
                if len(table) > HELD_SUMMARIES * counters:
                    yield from table.to_batches()
                    held = []
        if held:
            yield from condense(pa.concat_tables(held), keys, items, counters)[0].to_batches()

    def finished(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        item = table["item"].to_numpy()
        sums = np.zeros((2, group.max(initial=-1) + 1), np.int64)
        sums[:, group[~item]] = [table[c].to_numpy()[~item] for c in ("lost", "total")]
        weight, (lost, total) = table["weight"].to_numpy(), sums[:, group]
        done = table.select(names)
        for name, values in (("at_least", weight), ("at_most", weight + lost), ("total", total)):
            done = done.append_column(name, pa.array(values))
        yield from done.filter(pa.array(item)).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(_table(batch))
            if sum(map(len, held)) > 4 * counters:
                table, group = condense(pa.concat_tables(held), keys, items, counters)
                last = group == group[-1]  # rows are sorted by group, so all others are complete
                yield from finished(table.filter(pa.array(~last)), group[~last])
                held = [table.filter(pa.array(last))]
        if held:
            yield from finished(*condense(pa.concat_tables(held), keys, items, counters))

    state, result = (StructType([rows.schema[n] for n in names]) for _ in range(2))
    for name, kind in STATE:
        state = state.add(name, kind)
    for name in ("at_least", "at_most", "total"):
        result = result.add(name, LongType())
    value, zero = F.coalesce(F.col(weight), F.lit(0)).cast("long"), F.lit(0).cast("long")
    raw = rows.select(*names, F.lit(True).alias("item"), value.alias("weight"), zero.alias("lost"), value.alias("total"))
    partial = raw.mapInArrow(summarise, state).repartition(*keys).sortWithinPartitions(*keys)
    return partial.mapInArrow(merge, result)
