"""Typed lookups in the repeated ``event_params`` bag.

A parameter is read from the first element whose key equals the requested key
exactly; later repeats are ignored. The lookup is ``array_position`` over the
key array plus ``get`` on one value slot, so the Parquet reader only decodes the
key column and the slot that is asked for (nested column pruning), and no
lambda or generator is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string", "int", "float", "double")


def _params(params: str | Column) -> Column:
    return F.col(params) if isinstance(params, str) else params


def event_param(key: str, slot: str = "int", params: str | Column = "event_params", strict: bool = False) -> Column:
    """Value of ``key`` in ``slot`` (string, int, float or double) of the first matching element.

    NULL when the array is NULL or empty, the key is absent, or the first
    element with the key has that slot NULL. With ``strict=True`` a key that
    occurs twice raises an error instead of taking the first value.
    """
    if slot not in SLOTS:
        raise ValueError(f"unknown value slot {slot!r}; expected one of {SLOTS}")
    arr = _params(params)
    pos = F.array_position(arr.getField("key"), F.lit(key))
    value = F.get(arr.getField("value").getField(f"{slot}_value"), (pos - 1).cast("int"))
    if not strict:
        return value
    repeats = F.size(F.filter(arr.getField("key"), lambda k: k == F.lit(key)))
    return F.when(repeats > 1, F.raise_error(F.lit(f"parameter {key} repeated in one event"))).otherwise(value)


def session_id(params: str | Column = "event_params") -> Column:
    """The tagged session id: int slot of the first ``ga_session_id`` element."""
    return event_param("ga_session_id", "int", params)


def has_params(params: str | Column = "event_params") -> Column:
    """True when the parameter array is non-NULL and non-empty."""
    arr = _params(params)
    return arr.isNotNull() & (F.size(arr) > 0)


def has_param_value(key: str, slot: str = "int", params: str | Column = "event_params") -> Column:
    """True when any element has ``key`` with a non-NULL ``slot`` (not only the first one)."""
    arr = _params(params)
    return F.coalesce(
        F.exists(arr, lambda p: (p.getField("key") == F.lit(key)) & p.getField("value").getField(f"{slot}_value").isNotNull()),
        F.lit(False),
    )


def has_repeated_key(params: str | Column = "event_params") -> Column:
    """True when some key occurs two or more times in the array (NULL keys included)."""
    arr = _params(params)
    keys = arr.getField("key")
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))
