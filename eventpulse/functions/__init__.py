"""Column expressions: parsing of raw text fields, region codes, scores and URLs.

Everything here is a native Spark expression, so it stays inside whole-stage codegen.
"""

from eventpulse.functions.parse import (
    parse_decimal,
    parse_int,
    parse_long,
    region_hyphenated,
    state_of_region,
    normalised_score,
    impact_score,
    ratio_at_least,
    exact_ratio,
)
from eventpulse.functions.urls import url_domain

__all__ = [
    "parse_decimal",
    "parse_int",
    "parse_long",
    "region_hyphenated",
    "state_of_region",
    "normalised_score",
    "impact_score",
    "ratio_at_least",
    "exact_ratio",
    "url_domain",
]
