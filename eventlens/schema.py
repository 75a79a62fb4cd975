"""Declared schemas of the export tables. Nothing is inferred at read time."""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("source", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            ),
        ),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "geo",
            T.StructType([T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]),
        ),
        T.StructField(
            "device",
            T.StructType([T.StructField("category", T.StringType()), T.StructField("browser", T.StringType())]),
        ),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("shard", T.StringType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

REDELIVERY_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("exported_at", T.TimestampType())])

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("content_category", T.StringType()),
    ]
)

EVENT_NAME_MAP_SCHEMA = T.StructType(
    [T.StructField("export_name", T.StringType()), T.StructField("domain_name", T.StringType())]
)

FUNNEL_STAGES_SCHEMA = T.StructType(
    [
        T.StructField("funnel_name", T.StringType()),
        T.StructField("stage_order", T.IntegerType()),
        T.StructField("funnel_stage", T.StringType()),
        T.StructField("event_name", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "web_events": EVENT_SCHEMA,
    "redelivered_events": REDELIVERY_SCHEMA,
    "course_events": EVENT_SCHEMA,
    "content_taxonomy": TAXONOMY_SCHEMA,
    "event_name_map": EVENT_NAME_MAP_SCHEMA,
    "funnel_stages": FUNNEL_STAGES_SCHEMA,
}
