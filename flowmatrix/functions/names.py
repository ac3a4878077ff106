"""Column expressions over registry names and institution labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmatrix import defaults


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_handle(name: Column | str, pattern: str = defaults.HANDLE_PATTERN) -> Column:
    """Remove one leading registry handle, e.g. ``ABCD-AS-AP - Name`` -> ``Name``.

    Handles holding digits, lower case or leading white space do not match,
    so such names are returned unchanged. Applying it twice can strip a
    second handle (``TECH-GW - TECH Harbour`` -> ``TECH Harbour`` -> ``Harbour``).
    """
    return F.regexp_replace(_col(name), pattern, "")


def name_or_missing(name: Column | str) -> Column:
    """A missing registry name reads as the text ``nan``."""
    return F.coalesce(_col(name), F.lit(defaults.MISSING_NAME))


def research_flag(name: Column | str,
                  keywords: Iterable[str] = defaults.RESEARCH_KEYWORDS) -> Column:
    """``'Y'`` when the lower-cased name contains any keyword, else ``'N'``.

    Keywords match as plain substrings anywhere ('uni' matches
    'Communications'); a missing name is judged as the text 'nan'.
    """
    lowered = F.lower(name_or_missing(name))
    hit = None
    for word in keywords:
        test = lowered.contains(word.lower())
        hit = test if hit is None else (hit | test)
    if hit is None:
        return F.lit("N")
    return F.when(hit, F.lit("Y")).otherwise(F.lit("N"))


def country_part(country_code: Column | str) -> Column:
    """Lower-cased country for labels; a missing country becomes ``__``."""
    return F.coalesce(F.lower(_col(country_code)), F.lit(defaults.MISSING_COUNTRY))


def institution_label(country_code: Column | str, as_name: Column | str) -> Column:
    """``<country>.<name>`` with the handle rule applied to the (already cleaned) name.

    This is how the report names an institution on the matrix axis; the
    dimension name has had one handle removed already, so this removes a second.
    """
    return F.concat(country_part(country_code), F.lit("."),
                    strip_handle(name_or_missing(as_name)))


def label_country(label: Column | str) -> Column:
    """First two characters of a label: its country part."""
    return F.substring(_col(label), 1, 2)


def label_name(label: Column | str) -> Column:
    """Everything from the fourth character of a label: its display name."""
    return F.substr(_col(label), F.lit(4))


def home_first_key(label: Column | str, home: Iterable[str] = defaults.HOME_COUNTRIES) -> Column:
    """Sort key ``aa:<cc>`` for home-region labels and ``bb:<cc>`` for the rest."""
    cc = label_country(label)
    codes = []
    for code in home:
        codes.extend([code.upper(), code.lower()])
    return F.concat(F.when(cc.isin(codes), F.lit("aa:")).otherwise(F.lit("bb:")), cc)
