"""Region classes of countries, for colouring institutions on the chart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmatrix import defaults


def country_class(country: Column | str, mapping: Mapping[str, str],
                  default: str = defaults.DEFAULT_CLASS) -> Column:
    """Class of a country code through a small literal map; unlisted codes get ``default``.

    For a class table that lives in storage, join it instead (as the axis
    classification job does); this form suits a handful of fixed entries.
    """
    c = F.col(country) if isinstance(country, str) else country
    if not mapping:
        return F.lit(default)
    pairs = []
    for code, name in mapping.items():
        pairs.extend([F.lit(code), F.lit(name)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))
