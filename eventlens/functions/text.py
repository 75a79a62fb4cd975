"""URL and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_query_string(url: str | Column) -> Column:
    """Everything before the first '?'; the whole URL when it has none."""
    return F.substring_index(_c(url), "?", 1)


def page_path(url: str | Column) -> Column:
    """Report page path: the URL cut at its first '?', then one final '/' removed.

    Scheme, host, case and '#' fragments before any '?' are kept, and a double
    slash loses only one '/'. ``\\z`` anchors at the very end of the text.
    """
    return F.regexp_replace(strip_query_string(url), r"/\z", "")


def url_host(url: str | Column) -> Column:
    """Lower-cased text after the first '://' up to the next '/', '?', '#' or the end.

    NULL when the URL has no '://'.
    """
    u = _c(url)
    host = F.regexp_extract(u, r"(?s)^.*?://([^/?#]*)", 1)
    return F.when(F.instr(u, "://") > 0, F.lower(host))


def query_string(url: str | Column) -> Column:
    """Text after the first '?' up to the first '#' (or the end); NULL without a '?'."""
    u = _c(url)
    after = F.substring(u, F.instr(u, "?") + 1, 2147483647)
    return F.when(F.instr(u, "?") > 0, F.substring_index(after, "#", 1))


def query_param(url: str | Column, name: str) -> Column:
    """Raw value of the first ``name=value`` item of the URL's query (items split on '&').

    Taken as is: no decoding, case kept, possibly empty. NULL when absent.
    """
    q = query_string(url)
    pattern = r"(?s)(?:^|&)" + _regex_quote(name) + r"=([^&]*)"
    return F.when(F.regexp_like(q, F.lit(pattern)), F.regexp_extract(q, pattern, 1))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def normalize_search_term(term: str | Column) -> Column:
    """Lower case, trimmed, inner runs of white space collapsed to one space.

    White space is Unicode white space; accents and scripts are kept.
    """
    t = F.lower(_c(term))
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.regexp_replace(t, r"^ | $", "")
