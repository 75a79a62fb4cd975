"""Rule-based labels for pages and traffic sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens import config


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_category(path: str | Column, rules=config.CATEGORY_RULES, other: str = config.OTHER) -> Column:
    """Label of the first rule whose text occurs anywhere in the path (case-sensitive)."""
    p = _c(path)
    expr = None
    for text, label in rules:
        cond = p.contains(text)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other) if expr is not None else F.lit(other)


def channel_group(source: str | Column, medium: str | Column) -> Column:
    """Default channel group of a (source, medium) pair, by exact comparisons.

    A NULL medium matches no medium rule and ends up Other unless the pair is
    the direct pair.
    """
    s, m = _c(source), _c(medium)
    expr = None
    for mediums, label in config.CHANNEL_MEDIUM_RULES:
        cond = m.isin(*mediums)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when((s == config.DIRECT_SOURCE) & (m == config.DIRECT_MEDIUM), config.DIRECT)
    return expr.otherwise(config.OTHER)
