"""The traffic report: from the pair summary to the published N×N matrix.

``TrafficReport`` wires the operators into one lazy plan and exposes each
intermediate (axis, bucketed pairs, cell sums, dense cells, matrix) so the
measures of the chart reuse exactly the same definitions. It serves the
all-history report and split reports (one per router, one per day) alike;
split reports only add their key to every grouping and window.

Order of steps matters and follows the report's definition: senders are
ranked on all traffic before pinned labels are removed; ends are bucketed
onto the axis before the cells are summed; cells are scaled before the
noise floor; and the floor judges each direction on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.operators import institutions as inst
from flowmatrix.operators import matrix as mx
from flowmatrix.session import cut_lineage


class TrafficReport:
    """Lazy plan of one traffic report.

    pairs: all-time pair summary (sas, das, ibyt, ...) plus the split keys.
    dimension: cleaned AS dimension (as_number, as_name, country_code, research_flag).
    pinned: pinned labels (pos, label).
    keys: split columns present in ``pairs``; empty for the all-history report.
    cell_filter: optional filter on named pairs that feed the cells only
        (the axis still ranks senders on all traffic).
    orientation: 'sent', 'received' or 'both'.
    materialize: write the labelled dimension and the axis once to the
        shared checkpoint folder. The axis feeds four branches of the plan
        (both ends' placement, the catch-all index and the dense grid) and the
        dimension three; materialised, each is computed once and the final
        plan is a handful of joins. Both are small: one row per AS, and at
        most 56 labels per report.
    materialize_pairs: also write the pair summary first; it feeds the
        ranking and the cells. Pass False when ``pairs`` is already a stored
        table (as after a summary refresh). The summary holds at most the
        daily cut's rows per router-day.
    ends: the labelled dimension of an earlier report, if the dimension is the same.
    """

    def __init__(self, pairs: DataFrame, dimension: DataFrame, pinned: DataFrame,
                 keys: Sequence[str] = (), top_n: int = defaults.TOP_SENDERS,
                 rate: int = defaults.SAMPLING_RATE, min_bytes: int = defaults.MIN_CELL_BYTES,
                 cell_filter: Callable[[DataFrame], DataFrame] | None = None,
                 orientation: str = "sent", catch_all: str = defaults.CATCH_ALL,
                 groups: DataFrame | None = None, materialize: bool = True,
                 materialize_pairs: bool = True, ends: DataFrame | None = None):
        self.user_keys = list(keys)
        if self.user_keys:
            self.keys = self.user_keys
            self.pairs = pairs
        else:
            self.keys = [inst.GLOBAL_KEY]
            self.pairs = inst.with_global_key(pairs)
        self.materialize = materialize
        if materialize and materialize_pairs:
            self.pairs = cut_lineage(self.pairs)
        self.dimension = dimension
        self.pinned = pinned
        self.top_n = top_n
        self.rate = rate
        self.min_bytes = min_bytes
        self.cell_filter = cell_filter
        self.orientation = orientation
        self.catch_all = catch_all
        self._groups = groups
        self._ends = ends

    # -- helpers -------------------------------------------------------------------
    def _out(self, df: DataFrame) -> DataFrame:
        """Drop the constant key of the all-history report."""
        return df if self.user_keys else df.drop(inst.GLOBAL_KEY)

    @cached_property
    def groups(self) -> DataFrame:
        """One row per report: the distinct split keys (a single row when unsplit)."""
        if self._groups is not None:
            return self._groups if self.user_keys else inst.with_global_key(self._groups)
        if self.user_keys:
            return self.pairs.select(*self.keys).distinct()
        spark = self.pairs.sparkSession
        return spark.range(1).select(F.lit(0).alias(inst.GLOBAL_KEY))

    # -- institutions --------------------------------------------------------------
    def _keep(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.materialize else df

    @cached_property
    def ends(self) -> DataFrame:
        """The dimension with each AS's institution label."""
        return self._keep(inst.dimension_ends(self.dimension)) if self._ends is None else self._ends

    @cached_property
    def enriched(self) -> DataFrame:
        return inst.enrich_pairs(self.pairs, self.ends)

    @cached_property
    def totals(self) -> DataFrame:
        return inst.sender_totals(self.pairs, self.ends, self.keys)

    @cached_property
    def top(self) -> DataFrame:
        return inst.top_senders(self.totals, self.keys, self.top_n)

    @cached_property
    def axis(self) -> DataFrame:
        return self._keep(inst.institution_axis(self.top, self.pinned, self.groups, self.keys,
                                                self.catch_all))

    @cached_property
    def placed(self) -> DataFrame:
        feed = self.enriched if self.cell_filter is None else self.cell_filter(self.enriched)
        return inst.place_on_axis(feed, self.axis, self.keys, self.catch_all)

    # -- matrix ----------------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        """Scaled cell sums before the floor, only cells that have pairs."""
        if self.orientation == "both":
            return mx.two_way(mx.cell_sums(self.placed, self.keys, self.rate), self.keys)
        return mx.cell_sums(mx.orient(self.placed, self.orientation), self.keys, self.rate)

    @cached_property
    def dense(self) -> DataFrame:
        """All N² cells before the floor."""
        return mx.densify(self.cells, self.axis, self.keys)

    @cached_property
    def matrix(self) -> DataFrame:
        """All N² cells after the noise floor."""
        return mx.noise_floor(self.dense, self.min_bytes)

    # -- outputs without the constant key ----------------------------------------
    def output(self, name: str) -> DataFrame:
        return self._out(getattr(self, name))
