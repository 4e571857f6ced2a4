"""What users do over time: sessions and funnels from an event stream's table.

An event is ``(event_id, ts, user_id, event_type, ...)``. Users are followed along their
own timeline in pieces of limited length, so a very active one doesn't fill a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.timeline import with_nearest
from rowsmith.sources.tables import read_table
from rowsmith.workspace import written

SESSION_GAP = "30 minutes"
FUNNEL_SPAN = "168 hours"


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """(user_id, session_start, session_end, n_events): runs of events less than ``gap`` apart.

    Repeated rows count once, events without a user or a time not at all.
    """
    own = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts", "event_id").distinct()
    order = ["ts", "event_id"]
    after = with_nearest(written(own, "events"), "user_id", order, ["ts"], "last_", period="day")
    begins = F.col("last_ts").isNull() | (F.col("ts") >= F.col("last_ts") + F.expr(f"INTERVAL {gap}"))
    started = after.select("user_id", *order, F.when(begins, F.col("ts")).alias("start"))
    within = with_nearest(written(started, "session_starts"), "user_id", order, ["start"], "last_", period="day")
    session = F.coalesce("start", "last_start").alias("session_start")
    return within.groupBy("user_id", session).agg(F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("n_events"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of all users, ended by 30 minutes without an event."""
    return sessions(read_table(spark, tables_dir, "events"))


def funnel(events: DataFrame, span: str = FUNNEL_SPAN) -> DataFrame:
    """(day, n_view, n_click, n_purchase): users who view, then click, then purchase within ``span`` of the view.

    The next click after a view leaves the most time for a purchase, so no other one needs
    a look. Events of the same time don't follow each other.
    """
    kinds = ("view", "click", "purchase")
    own = events.where(F.col("event_type").isin(*kinds) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    moments = own.groupBy("user_id", "ts").agg(*[F.max(F.when(F.col("event_type") == k, F.col("ts"))).alias(k) for k in kinds])
    bought = with_nearest(written(moments, "moments"), "user_id", ["ts"], ["purchase"], "next_", later=True, period="day")
    clicked = bought.select("user_id", "ts", "view", F.when(F.col("click").isNotNull(), F.struct("click", F.col("next_purchase").alias("purchase"))).alias("click"))
    viewed = with_nearest(written(clicked, "clicks"), "user_id", ["ts"], ["click"], "next_", later=True, period="day").where("view IS NOT NULL")

    until = F.col("ts") + F.expr(f"INTERVAL {span}")
    steps = [F.max(F.coalesce(F.col(c) <= until, F.lit(False)).cast("int")).alias(n) for c, n in (("next_click.click", "clicked"), ("next_click.purchase", "bought"))]
    users = viewed.groupBy(F.to_date("ts").alias("day"), "user_id").agg(*steps)
    return users.groupBy("day").agg(F.count(F.lit(1)).alias("n_view"), F.sum("clicked").alias("n_click"), F.sum("bought").alias("n_purchase"))


def event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many users viewed, and how many of them went on to click and to purchase within seven days."""
    return funnel(read_table(spark, tables_dir, "events"))


# ---- DuckDB expected-result SQL ----

USER_SESSIONS_SQL = (
    "WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL), "
    "m AS (SELECT DISTINCT user_id, ts FROM e), "
    "g AS (SELECT *, ts - lag(ts) OVER w < INTERVAL 30 MINUTES AS joined FROM m WINDOW w AS (PARTITION BY user_id ORDER BY ts)), "
    "s AS (SELECT user_id, ts, count(*) FILTER (WHERE joined IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM g) "
    "SELECT user_id, min(ts), max(ts), count(DISTINCT event_id) FROM s JOIN e USING (user_id, ts) GROUP BY user_id, s"
)
EVENT_FUNNEL_SQL = (
    "WITH e AS (SELECT DISTINCT user_id AS u, ts, event_type AS k FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL), "
    "c AS (SELECT v.u, v.ts, c.ts AS c FROM e v JOIN e c ON v.u = c.u AND v.k = 'view' AND c.k = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 168 HOURS), "
    "p AS (SELECT DISTINCT c.u, c.ts FROM c JOIN e p ON c.u = p.u AND p.k = 'purchase' AND p.ts > c.c AND p.ts <= c.ts + INTERVAL 168 HOURS) "
    "SELECT ts::DATE AS day, count(DISTINCT u), count(DISTINCT u) FILTER (WHERE (u, ts) IN (SELECT (u, ts) FROM c)), "
    "count(DISTINCT u) FILTER (WHERE (u, ts) IN (SELECT (u, ts) FROM p)) FROM e WHERE k = 'view' GROUP BY 1"
)
