"""Text keys for matching names, emails, phones and URL parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def casefold_key(text: Column | str) -> Column:
    """Trim surrounding white space and lower-case, so case and padding do not matter."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def digits_key(text: Column | str, min_digits: int = 8) -> Column:
    """Only the ASCII digits of ``text``; NULL when fewer than ``min_digits`` remain."""
    col = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def url_param_decode(value: Column) -> Column:
    """Percent-decode a query value; '+' stays a plus and malformed escapes keep the raw text."""
    protected = F.replace(value, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), value)


def query_param(url: Column | str, name: str) -> Column:
    """Value of the first query parameter named exactly ``name``.

    The query is the text after the first '?', split on '&'; a pair's name is the text
    before its first '='. NULL when the URL is NULL or has no such parameter.
    """
    col = F.col(url) if isinstance(url, str) else url
    has_query = F.instr(col, "?") > 0
    query = F.substring(col, F.instr(col, "?") + 1, 1 << 30)
    pairs = F.split(query, "&")
    matching = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.get(matching, 0)
    raw_value = F.when(F.instr(first, "=") > 0,
                       F.substring(first, F.instr(first, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    return F.when(has_query & first.isNotNull(), url_param_decode(raw_value))
