"""What people do in CME modules, lesson by lesson.

A lesson page's URL holds a segment ``lesson-N``; the text before it names the module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import event_param, event_time, pct
from eventlens.operators.common import with_session_fields
from eventlens.operators.quality import row_digest
from eventlens.sources.events import shard_range

# Host (never searched), module, and the first path segment that is 'lesson-' and one to four digits.
LESSON_URL = r"(?s)^((?:[^/:]*://[^/]*)?+.*?)/lesson-([0-9]{1,4})(?:/.*)?\z"
MODULE_SECTION = "/cme/"


def with_lesson(events: DataFrame) -> DataFrame:
    """Add ``module`` and ``lesson`` of each event's page; both are NULL on pages that are no CME lesson."""
    url = F.regexp_extract(event_param("page_location", "string"), r"^[^?#]*", 0)
    module = F.regexp_extract(url, LESSON_URL, 1)
    found = events.withColumn("module", F.when(module.contains(MODULE_SECTION), module))
    return found.withColumn("lesson", F.when(F.col("module").isNotNull(), F.regexp_extract(url, LESSON_URL, 2).cast("int")))


def module_progress(events: DataFrame, start: str = config.DEFAULT_START, end: str = config.DEFAULT_END) -> DataFrame:
    """Per module and lesson seen: sessions that viewed it, got at least as far, and got no further.

    A session's progress is its greatest lesson, whether or not it skipped others.
    Windows hold one row per lesson, of which a module has at most 10,000.
    """
    views = with_lesson(with_session_fields(shard_range(events, start, end).where(F.col("event_name") == config.PAGE_VIEW)))
    views = views.where("module IS NOT NULL AND user_pseudo_id IS NOT NULL AND sid IS NOT NULL")
    session = ["module", "user_pseudo_id", "sid"]
    seen = views.select(*session, "lesson").distinct()
    stops = F.col("lesson") == F.max("lesson").over(Window.partitionBy(*session))
    lessons = seen.withColumn("stops", stops).groupBy("module", "lesson").agg(
        F.count(F.lit(1)).alias("viewed_sessions"), F.count_if("stops").alias("stopped_sessions")
    )
    module = Window.partitionBy("module")
    from_the_end = module.orderBy(F.col("lesson").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum("stopped_sessions").over(from_the_end)
    return lessons.select(
        "module", "lesson", "viewed_sessions", reached.alias("reached_sessions"), "stopped_sessions",
        pct(reached, F.sum("stopped_sessions").over(module)).alias("reached_pct"),
    )


def cme_transcripts(events: DataFrame) -> DataFrame:
    """Per signed-in professional and module: status, when it was started and completed, lessons and study time.

    A row delivered twice counts once. Rows are told apart by a digest, so no
    full row is shuffled.
    """
    ev = with_lesson(events.where(F.col("user_id").isNotNull())).where(F.col("module").isNotNull())
    ms = event_param("engagement_time_msec").alias("ms")
    once = ev.select("user_id", "module", "lesson", "event_name", "event_timestamp", ms, row_digest()).distinct()
    first = lambda name: F.min(F.when(F.col("event_name") == name, F.col("event_timestamp")))
    # one row per lesson first, so that lessons are counted without repeating the rows
    lessons = once.groupBy("user_id", "module", "lesson").agg(
        F.min("event_timestamp").alias("seen"), first(config.MODULE_START).alias("started"),
        first(config.MODULE_COMPLETE).alias("completed"), F.sum("ms").alias("ms"),
        F.max(F.col("event_name") == config.PAGE_VIEW).alias("viewed"),
    )
    records = lessons.groupBy("user_id", "module").agg(
        *[F.min(c).alias(c) for c in ("seen", "started", "completed")],
        F.count_if("viewed").alias("lessons_viewed"), F.coalesce(F.sum("ms"), F.lit(0)).alias("ms"),
    )
    status = F.when(F.col("completed").isNotNull(), "completed").when(F.col("started").isNotNull(), "started").otherwise("viewed")
    return records.select(
        "user_id", "module", status.alias("status"), event_time("seen").alias("first_seen"),
        event_time("started").alias("started_at"), event_time("completed").alias("completed_at"),
        "lessons_viewed", (F.col("ms") / 60000.0).alias("study_minutes"),
    )
