"""Predictive jobs: daily session forecast, completion propensity and content
recommendations for signed-in professionals.

Features are built with DataFrame aggregations; models use Spark ML, which
fits on partitioned data (logistic regression by L-BFGS, implicit-feedback
ALS by alternating least squares) instead of collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import channel_group, content_category, event_param, local_hour
from eventlens.operators.common import with_page_path, with_session_fields
from eventlens.sources.events import shard_range

# ---------------------------------------------------------------- forecast


def daily_sessions_forecast(daily: DataFrame, horizon: int = 28, level_days: int = 28) -> DataFrame:
    """Forecast sessions and engaged sessions for the ``horizon`` days after the last report date.

    Seasonal-level model: the level is the mean of the last ``level_days``
    report days, scaled by the weekday's index (the weekday's mean over the
    whole history divided by the overall mean). The band is the level-scaled
    forecast plus or minus twice the in-sample residual standard deviation.
    Everything runs over the report's one row per date.
    """
    dow = F.dayofweek("date")
    hist = daily.select("date", dow.alias("dow"), F.col("sessions").cast("double").alias("s"), F.col("engaged_sessions").cast("double").alias("e"))
    # overall, level and resid are one-row global aggregates, so broadcasting them is bounded.
    overall = hist.agg(F.avg("s").alias("ms"), F.avg("e").alias("me"), F.max("date").alias("last")).withColumn("_k", F.lit(0))
    recent_cut = F.date_sub(F.col("last"), level_days - 1)
    level = (
        hist.withColumn("_k", F.lit(0))
        .join(F.broadcast(overall), "_k")
        .where(F.col("date") >= recent_cut)
        .groupBy("_k")
        .agg(F.avg("s").alias("ls"), F.avg("e").alias("le"))
    )
    idx = (
        hist.withColumn("_k", F.lit(0))
        .join(F.broadcast(overall), "_k")
        .groupBy("dow")
        .agg(
            F.try_divide(F.avg("s"), F.first("ms")).alias("fs"),
            F.try_divide(F.avg("e"), F.first("me")).alias("fe"),
        )
    )
    fitted = hist.join(idx, "dow").withColumn("_k", F.lit(0)).join(F.broadcast(level), "_k")
    resid = fitted.agg(
        F.stddev_pop(F.col("s") - F.col("ls") * F.col("fs")).alias("rs"),
        F.stddev_pop(F.col("e") - F.col("le") * F.col("fe")).alias("re"),
    ).withColumn("_k", F.lit(0))
    future = overall.select(
        "_k", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date")
    ).withColumn("dow", dow)
    f = future.join(idx, "dow", "left").join(F.broadcast(level), "_k").join(F.broadcast(resid), "_k")
    s_hat = F.col("ls") * F.coalesce("fs", F.lit(1.0))
    e_hat = F.col("le") * F.coalesce("fe", F.lit(1.0))
    return f.select(
        "date",
        F.round(s_hat, 2).alias("sessions_forecast"),
        F.round(F.greatest(s_hat - 2 * F.col("rs"), F.lit(0.0)), 2).alias("sessions_lower"),
        F.round(s_hat + 2 * F.col("rs"), 2).alias("sessions_upper"),
        F.round(e_hat, 2).alias("engaged_sessions_forecast"),
    ).orderBy("date")


# ---------------------------------------------------------------- propensity

EARLY_MINUTES = 10
CATEGORICAL = ("platform", "device_category", "channel_group")
NUMERIC = (
    "early_events",
    "early_page_views",
    "early_scrolls",
    "early_module_starts",
    "early_pdf_downloads",
    "early_cme_views",
    "early_engagement_sec",
    "is_new",
    "signed_in",
    "start_hour",
)


def session_features(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, early_minutes: int = EARLY_MINUTES
) -> DataFrame:
    """Per (user, session id): behaviour in the session's first minutes, context, and whether it completed.

    Only clock minutes before the one of the first completion count, so no
    feature sees the outcome. ``completed_early`` marks sessions that completed
    within the first minutes. Events are summed by minute before they are
    shuffled, so a session is as many rows as it has minutes.
    """
    ev = with_page_path(with_session_fields(shard_range(events, start, end))).where(
        F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull()
    )
    keys = ["user_pseudo_id", "sid"]
    context = {
        "platform": F.col("platform"),
        "device_category": F.col("device.category"),
        "channel_group": channel_group(F.col("traffic_source.source"), F.col("traffic_source.medium")),
    }

    def n(name):
        return F.count_if(F.col("event_name") == name)

    minutes = ev.groupBy(
        *keys,
        F.floor(F.col("event_timestamp") / 60_000_000).alias("minute"),
        *[c.alias(name) for name, c in context.items()],
    ).agg(
        F.min("event_timestamp").alias("t0"),
        n(config.MODULE_COMPLETE).alias("completions"),
        F.count(F.lit(1)).alias("early_events"),
        n(config.PAGE_VIEW).alias("early_page_views"),
        n(config.SCROLL).alias("early_scrolls"),
        n(config.MODULE_START).alias("early_module_starts"),
        n(config.PDF_DOWNLOAD).alias("early_pdf_downloads"),
        F.count_if((F.col("event_name") == config.PAGE_VIEW) & F.col("page_path").contains("/cme/")).alias("early_cme_views"),
        (F.sum("ms") / 1000.0).alias("early_engagement_sec"),
        F.max((event_param("ga_session_number") == 1).cast("int")).alias("is_new"),
        F.max(F.col("user_id").isNotNull().cast("int")).alias("signed_in"),
    )
    session = Window.partitionBy(*keys)
    minutes = minutes.withColumns(
        {
            "cut": F.min("minute").over(session) + early_minutes,
            "completed": F.min(F.when(F.col("completions") > 0, F.col("minute"))).over(session),
        }
    )
    early = F.col("minute") < F.least("cut", "completed")  # least skips NULL

    def of_early(name, how=F.sum):
        return F.coalesce(how(F.when(early, F.col(name))), F.lit(0)).cast("double").alias(name)

    flags = ("is_new", "signed_in")
    sessions = minutes.groupBy(*keys).agg(
        # Context of the session's first row; the struct order breaks ties on time deterministically.
        F.min(F.struct("t0", *context)).alias("first"),
        *[of_early(c, F.max if c in flags else F.sum) for c in NUMERIC if c != "start_hour"],
        F.max(F.col("completed").isNotNull().cast("int")).alias("label"),
        F.coalesce(F.max(F.col("completed") < F.col("cut")), F.lit(False)).alias("completed_early"),
    )
    return sessions.select(
        "user_pseudo_id",
        F.col("sid").alias("session_id"),
        F.coalesce("first.platform", F.lit("unknown")).alias("platform"),
        F.coalesce("first.device_category", F.lit("unknown")).alias("device_category"),
        "first.channel_group",
        *[c for c in NUMERIC if c != "start_hour"],
        local_hour("first.t0").cast("double").alias("start_hour"),
        "label",
        "completed_early",
    )


def _split(df: DataFrame, holdout_pct: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("user_pseudo_id"), F.lit(100))
    side = F.when(bucket < holdout_pct, "holdout").otherwise("train")
    return df.withColumn("split", F.when(F.col("completed_early"), "completed").otherwise(side))


def completion_propensity(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, holdout_pct: int = 20
) -> DataFrame:
    """Score every user session by its probability of completing a CME module.

    A logistic regression on early-session behaviour and context is fitted on
    the sessions of a hash-chosen share of users; every session is scored, with
    its split, so held-out accuracy can be measured on the ``holdout`` rows.
    Sessions that completed before the early minutes were over have nothing
    left to predict: their split is ``completed``, and they train nothing.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = _split(session_features(events, start, end), holdout_pct).cache()
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL]))
    stages.append(VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_v" for c in CATEGORICAL]], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "user_pseudo_id",
        "session_id",
        "platform",
        "device_category",
        "channel_group",
        "early_page_views",
        "early_module_starts",
        "early_engagement_sec",
        vector_to_array("probability")[1].alias("completion_probability"),
        "label",
        "split",
    )


# ---------------------------------------------------------------- recommendations

RECOMMENDABLE = ("CME Module", "Clinical Journal", "News & Trials", "Prescribing Guide", "Symposium")


def interactions(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Implicit feedback of signed-in professionals: (user_id, page_path, strength).

    Strength is page views plus engaged minutes on the page, over pages of
    the recommendable content categories.
    """
    ev = with_page_path(with_session_fields(shard_range(events, start, end))).where(
        F.col("user_id").isNotNull() & F.col("page_path").isNotNull()
    )
    ev = ev.where(content_category("page_path").isin(*RECOMMENDABLE))
    return ev.groupBy("user_id", "page_path").agg(
        (
            F.count_if(F.col("event_name") == config.PAGE_VIEW)
            + F.coalesce(F.sum("ms"), F.lit(0)) / 60000.0
        ).alias("strength")
    ).where(F.col("strength") > 0)


def _index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Dense integer ids for the distinct values of ``col``, numbered in sorted value order.

    The values are range-sorted and then numbered with ``zipWithIndex``, so the
    ids are a function of the values alone: recomputing a lost partition
    gives the same ids wherever the index is joined.
    """
    distinct = df.select(col).distinct().orderBy(col)
    rdd = distinct.rdd.map(lambda r: r[0]).zipWithIndex().map(lambda t: (t[0], int(t[1])))
    return df.sparkSession.createDataFrame(rdd, f"{col} string, {name} int")


def content_recommendations(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, k: int = 10, rank: int = 16, seed: int = 7
) -> DataFrame:
    """Top ``k`` unseen content pages per signed-in professional, by implicit-feedback ALS.

    Candidates are the model's top ``k + m`` items for a user who has seen at
    most ``m`` pages (users binned by powers of two), so removing seen pages
    always leaves the exact top ``k`` unseen pages (or all unseen pages when
    fewer exist), while the candidate volume follows each user's own history.
    """
    from pyspark.ml.recommendation import ALS

    inter = interactions(events, start, end).cache()
    users = _index(inter, "user_id", "uid")
    items = _index(inter, "page_path", "iid")
    data = inter.join(users, "user_id").join(items, "page_path").cache()
    als = ALS(
        userCol="uid",
        itemCol="iid",
        ratingCol="strength",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.1,
        alpha=10.0,
        coldStartStrategy="drop",
        seed=seed,
    )
    model = als.fit(data)
    seen = data.groupBy("uid").agg(F.count(F.lit(1)).alias("seen"))
    # Users are binned by how many pages they have seen (powers of two); a bin whose users have seen
    # at most m pages asks for k + m candidates each, which always leaves the exact top k unseen.
    binned = seen.withColumn("bin", F.ceil(F.log2(F.col("seen"))).cast("int"))
    bins = [r["bin"] for r in binned.select("bin").distinct().collect()]
    n_items = items.count()
    recs = None
    for b in sorted(bins):
        subset = binned.where(F.col("bin") == b).select("uid")
        cand = model.recommendForUserSubset(subset, int(min(n_items, k + 2**b)))
        part = cand.select("uid", F.explode("recommendations").alias("r")).select(
            "uid", F.col("r.iid").alias("iid"), F.col("r.rating").alias("score")
        )
        recs = part if recs is None else recs.unionByName(part)
    unseen = recs.join(data.select("uid", "iid"), ["uid", "iid"], "left_anti")
    w = Window.partitionBy("uid").orderBy(F.desc("score"), F.asc("iid"))
    top = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    out = top.join(users, "uid").join(items, "iid")
    return out.select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "page_path",
        content_category("page_path").alias("content_category"),
        F.col("score").cast("double").alias("score"),
    )
