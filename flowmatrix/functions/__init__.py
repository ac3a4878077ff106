"""Column helpers: name cleaning, research flags, labels, volumes."""

from flowmatrix.functions.names import (
    country_part,
    home_first_key,
    institution_label,
    label_country,
    label_name,
    name_or_missing,
    research_flag,
    strip_handle,
)
from flowmatrix.functions.classes import country_class
from flowmatrix.functions.volumes import format_volume, scale_sampled

__all__ = [
    "country_class", "country_part", "format_volume", "home_first_key", "institution_label",
    "label_country", "label_name", "name_or_missing", "research_flag",
    "scale_sampled", "strip_handle",
]
