"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage codegen and never leave the JVM."""

from eventlens.functions.classify import channel_group, content_category
from eventlens.functions.numeric import int_div, mean_ratio, pct, round_ratio
from eventlens.functions.params import (
    event_param,
    has_param_value,
    has_params,
    has_repeated_key,
    session_id,
)
from eventlens.functions.text import (
    normalize_search_term,
    page_path,
    query_param,
    strip_query_string,
    url_host,
)
from eventlens.functions.time import (
    event_date,
    event_time,
    local_day_number,
    local_hour,
    local_weekday,
    week_start,
)

__all__ = [
    "channel_group",
    "content_category",
    "event_date",
    "event_param",
    "event_time",
    "has_param_value",
    "has_params",
    "has_repeated_key",
    "int_div",
    "local_day_number",
    "local_hour",
    "local_weekday",
    "mean_ratio",
    "normalize_search_term",
    "page_path",
    "pct",
    "query_param",
    "round_ratio",
    "session_id",
    "strip_query_string",
    "url_host",
    "week_start",
]
