"""Profiles of persons, who may use several cookies and sign in with several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import event_param, event_time, session_id
from eventlens.operators.identity import connected_components
from eventlens.operators.quality import row_digest


def person_profiles(events: DataFrame) -> DataFrame:
    """One row per person: cookies, signed-in ids, time span, active days, sessions, views, completions, engagement.

    Cookies and signed-in ids are nodes, linked by rows that carry both; a person
    is all that is linked, or a lone node. Rows with neither id are left out, and
    a row delivered twice counts once. Everything is summed up per node before it
    meets the persons, so neither a busy cookie nor a giant person is a hot key.
    """
    cookie, uid = F.concat(F.lit("c:"), "user_pseudo_id"), F.concat(F.lit("u:"), "user_id")
    rows = events.where("user_pseudo_id IS NOT NULL OR user_id IS NOT NULL").select(
        "user_pseudo_id", "user_id", "event_date", "event_timestamp", "event_name",
        session_id().alias("sid"), event_param("engagement_time_msec").alias("ms"), row_digest(),
    )
    cells = rows.distinct().groupBy("user_pseudo_id", "user_id", "event_date", "sid").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.sum("ms").alias("ms"),
        F.count_if(F.col("event_name") == config.PAGE_VIEW).alias("views"),
        F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("completions"),
    ).checkpoint()  # read several times below

    links = cells.where("user_pseudo_id IS NOT NULL AND user_id IS NOT NULL")
    of_cookie, of_uid = connected_components(links.select(F.col("user_pseudo_id").alias("cookie"), F.col("user_id").alias("uid")).distinct())
    person = F.concat(F.lit("u:"), "label").alias("person_key")
    persons = of_cookie.select(F.concat(F.lit("c:"), "cookie").alias("node"), person)
    persons = persons.union(of_uid.select(F.concat(F.lit("u:"), "uid"), person)).checkpoint()

    def by_person(facts: DataFrame) -> DataFrame:
        return facts.join(persons, "node", "left").withColumn("person_key", F.coalesce("person_key", "node"))

    # a row belongs to the person of either of its ids
    activity = cells.withColumn("node", F.coalesce(uid, cookie))
    totals = activity.groupBy("node").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("views", "completions", "ms")],
    )
    # a cookie is one person's, so its sessions add up
    sessions = cells.where("user_pseudo_id IS NOT NULL").select(cookie.alias("node"), "sid").distinct()
    cookies = sessions.groupBy("node").agg(F.count("sid").alias("sessions"), F.lit(1).alias("cookies"))
    uids = cells.where("user_id IS NOT NULL").select(uid.alias("node"), F.lit(1).alias("user_ids")).distinct()
    facts = totals.unionByName(cookies, allowMissingColumns=True).unionByName(uids, allowMissingColumns=True)
    days = by_person(activity.select("node", "event_date").distinct()).select("person_key", "event_date").distinct()
    days = days.groupBy("person_key").agg(F.count(F.lit(1)).alias("active_days"))

    count = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    found = by_person(facts).groupBy("person_key").agg(
        count("cookies", "cookies"), count("user_ids", "user_ids"),
        event_time(F.min("first")).alias("first_seen"), event_time(F.max("last")).alias("last_seen"),
        count("sessions", "sessions"), count("views", "page_views"), count("completions", "cme_completions"),
        F.sum("ms").alias("total_eng_ms"),
    )
    return found.join(days, "person_key").select(
        "person_key", "cookies", "user_ids", "first_seen", "last_seen", "active_days",
        "sessions", "page_views", "cme_completions", "total_eng_ms",
    )
