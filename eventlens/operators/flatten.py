"""Typed views of the raw export: flat events, long parameters, name mapping and
page/channel dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import channel_group, content_category, event_date, event_param, event_time, page_path
from eventlens.operators.common import broadcast_if_small
from eventlens.schema import EVENT_COLUMNS

# Documented parameters of the flat table: (output column, parameter key, value slot).
FLAT_PARAMS = (
    ("session_id", "ga_session_id", "int"),
    ("session_number", "ga_session_number", "int"),
    ("page_location", "page_location", "string"),
    ("page_referrer", "page_referrer", "string"),
    ("page_title", "page_title", "string"),
    ("engagement_time_msec", "engagement_time_msec", "int"),
    ("session_engaged", "session_engaged", "int"),
    ("entrances", "entrances", "int"),
    ("percent_scrolled", "percent_scrolled", "int"),
)


def flatten_events(events: DataFrame) -> DataFrame:
    """One flat, typed row per event: context fields and documented parameters as columns."""
    params = {name: event_param(key, slot).alias(name) for name, key, slot in FLAT_PARAMS}
    return events.select(
        event_date("event_date").alias("event_date"),
        event_time("event_timestamp").alias("event_time"),
        "event_name",
        "user_pseudo_id",
        "user_id",
        "platform",
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("device.category").alias("device_category"),
        F.col("device.browser").alias("browser"),
        params["session_id"],
        params["session_number"],
        params["page_location"],
        params["page_referrer"],
        params["page_title"],
        params["engagement_time_msec"],
        params["session_engaged"],
        params["entrances"],
        params["percent_scrolled"],
        "shard",
    )


def event_params_long(events: DataFrame) -> DataFrame:
    """One row per parameter element, with its 0-based position and all four value slots.

    Events with a NULL or empty array produce no rows; a NULL element gives a
    row with NULL key and slots.
    """
    exploded = events.select(
        "shard", "event_date", "event_name", "event_timestamp", "user_pseudo_id", F.posexplode("event_params")
    )
    return exploded.select(
        "shard",
        "event_date",
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        F.col("pos").cast("int").alias("param_index"),
        F.col("col.key").alias("key"),
        F.col("col.value.string_value").alias("string_value"),
        F.col("col.value.int_value").alias("int_value"),
        F.col("col.value.float_value").alias("float_value"),
        F.col("col.value.double_value").alias("double_value"),
    )


def param_slot_profile(events: DataFrame) -> DataFrame:
    """Per parameter key: events having it, occurrences, slots used, empty values and repeats.

    Elements are exploded with their position. An element is its event's
    first occurrence of the key when ``array_position`` points back at it, so
    first occurrences mark "event has the key"; the events that repeat some
    key (rare, detected by comparing the key array with its distinct keys)
    also count, for their first occurrences, how often the key occurs. No row
    ids and no regrouping by event are needed, and the per-element lambdas
    run only for NULL keys and repeating events.
    """
    keys = F.col("event_params.key")
    el = events.select(
        "event_name",
        keys.alias("keys"),
        (F.size(keys) > F.size(F.array_distinct(keys))).alias("repeats"),
        F.posexplode("event_params").alias("pos", "p"),
    )
    key = F.col("p.key")

    def same_key(k):
        return k.eqNullSafe(key)

    first = F.when(
        key.isNull(), F.size(F.filter(F.slice(F.col("keys"), 1, F.col("pos")), same_key)) == 0
    ).otherwise(F.array_position(F.col("keys"), key) == F.col("pos") + 1)
    repeated = F.col("repeats") & first & (F.size(F.filter(F.col("keys"), same_key)) >= 2)
    v = F.col("p.value")
    empty = (
        v.getField("string_value").isNull()
        & v.getField("int_value").isNull()
        & v.getField("float_value").isNull()
        & v.getField("double_value").isNull()
    )
    marked = el.select(
        "event_name", key.alias("key"), first.alias("first"), F.coalesce(repeated, F.lit(False)).alias("repeated"),
        v.alias("v"), empty.alias("empty"),
    )
    return marked.groupBy("key").agg(
        F.count_if(F.col("first")).alias("events"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count("v.string_value").alias("string_slot"),
        F.count("v.int_value").alias("int_slot"),
        F.count("v.float_value").alias("float_slot"),
        F.count("v.double_value").alias("double_slot"),
        F.count_if(F.col("empty")).alias("no_value"),
        F.count_if(F.col("repeated")).alias("repeated_events"),
        F.count_distinct(F.when(F.col("first"), F.col("event_name"))).alias("event_names"),
    )


def map_event_names(events: DataFrame, name_map: DataFrame) -> DataFrame:
    """Rename export event names to site names by exact match; unknown names pass through.

    The mapping table is broadcast after a size check; one mapping per export
    name keeps the row count unchanged.
    """
    m = broadcast_if_small(
        name_map.select(F.col("export_name").alias("_export"), F.col("domain_name").alias("_domain")).dropDuplicates(
            ["_export"]
        )
    )
    joined = events.join(m, events["event_name"] == m["_export"], "left")
    cols = [F.coalesce("_domain", "event_name").alias("event_name") if c == "event_name" else F.col(c) for c in EVENT_COLUMNS]
    return joined.select(*cols)


def normalize_page_paths(events: DataFrame) -> DataFrame:
    """Every distinct page URL with its report page path, category and row count."""
    loc = events.select(event_param("page_location", "string").alias("page_location")).where(
        F.col("page_location").isNotNull()
    )
    urls = loc.groupBy("page_location").agg(F.count(F.lit(1)).alias("urls"))
    return urls.select(
        "page_location",
        page_path("page_location").alias("page_path"),
        content_category(page_path("page_location")).alias("content_category"),
        "urls",
    )


def categorize_by_taxonomy(pages: DataFrame, taxonomy: DataFrame, other: str = "Other") -> DataFrame:
    """Label each page path by the lowest-priority taxonomy rule whose LIKE pattern matches it.

    The rule table is broadcast (after a size check) and matched with a
    non-equi join; pages are already clustered by path, so picking the best
    rule per page needs no further shuffle.
    """
    rules = broadcast_if_small(taxonomy.select("priority", "pattern", "content_category"))
    matched = pages.join(rules, F.like(F.col("page_path"), F.col("pattern")), "left")
    best = matched.groupBy("page_path").agg(F.min(F.struct("priority", "content_category")).alias("m"))
    return best.select(
        "page_path",
        F.coalesce(F.col("m.content_category"), F.lit(other)).alias("content_category"),
        F.col("m.priority").cast("int").alias("matched_priority"),
    )


def distinct_page_paths(events: DataFrame) -> DataFrame:
    """Distinct non-NULL report page paths over all events."""
    p = events.select(page_path(event_param("page_location", "string")).alias("page_path"))
    return p.where(F.col("page_path").isNotNull()).distinct()


def channel_groups(events: DataFrame) -> DataFrame:
    """Every (source, medium) pair seen, with its default channel group, events and users."""
    pairs = events.groupBy(
        F.col("traffic_source.source").alias("source"), F.col("traffic_source.medium").alias("medium")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users"))
    return pairs.select(
        "source", "medium", channel_group("source", "medium").alias("channel_group"), "events", "users"
    )
