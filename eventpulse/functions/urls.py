"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_domain(url: Column | str) -> Column:
    """Lower-cased host of a URL: the text after the first ``://`` up to the first
    ``/``, ``?``, ``#`` or ``:``. NULL when the URL has no ``://``."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(
        u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?#:]*)", 1))
    )
