"""Named aggregate and predicate pieces the reports are built from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions.numeric import mean_ratio


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_engaged(ms: str | Column, threshold: int = config.ENGAGED_MS) -> Column:
    """Strictly more than ``threshold`` milliseconds of summed engagement (NULL stays NULL)."""
    return _c(ms) > F.lit(threshold)


def count_events(name: str, col: str = "event_name") -> Column:
    """Number of rows whose event name equals ``name`` exactly (a conditional count)."""
    return F.count_if(F.col(col) == F.lit(name))


def any_event(name: str, col: str = "event_name") -> Column:
    """1 when the group has a row named ``name``, else 0."""
    return F.max(F.when(F.col(col) == F.lit(name), 1).otherwise(0))


def distinct_sessions(key: str | Column) -> Column:
    """Distinct non-NULL session keys (exact)."""
    return F.count_distinct(_c(key))


def engaged_sessions(key: str | Column, ms: str | Column, threshold: int = config.ENGAGED_MS) -> Column:
    """Distinct session keys whose engagement is over the threshold."""
    return F.count_distinct(F.when(is_engaged(ms, threshold), _c(key)))


def mean_engagement_seconds(total_ms: str | Column, groups: str | Column) -> Column:
    """Mean of non-NULL engagement sums in seconds, to 1 dp, from their total and count."""
    return mean_ratio(_c(total_ms), _c(groups), 1000, 1)
