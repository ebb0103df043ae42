"""URL parsing helpers for operators that evaluate documents by site."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, regexp_replace

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: Column) -> Column:
    """Return the lowercased host without the port or leading ``www.``, or null if the URL has no host."""
    return nullif(
        regexp_replace(lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\.|\.$", ""),
        lit(""),
    )


def extract_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(url, _URL_PATTERN, 2)
