"""Column expressions that extract URL components and tolerate malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tail(url: Column | str) -> Column:
    """Extract the query string and fragment, including their ``?`` and ``#`` delimiters."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
