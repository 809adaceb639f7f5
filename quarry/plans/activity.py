"""Jobs over the activity archive (``repo_events``) and the company roster.

All counting happens in partial-then-final aggregates, so the automation
account that owns a tenth of the archive collapses to one row per partition
before any shuffle. The roster is joined as a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import archive_file_rank, archive_file_start, utc_date, utc_hour
from quarry.operators.joins import bounded_broadcast, semi_join
from quarry.session import store
from quarry.sources.members import clean_members

PUSH = "PushEvent"


def _pushes(events: DataFrame, event_type: str = PUSH) -> DataFrame:
    return events.where(F.col("type") == F.lit(event_type))


def member_push_counts(events: DataFrame, members: DataFrame, event_type: str = PUSH) -> DataFrame:
    """Rows of ``event_type`` per member login; members without any are absent."""
    logins = _pushes(events, event_type).select(F.col("actor.login").alias("login"))
    return semi_join(logins, clean_members(members), "login").groupBy("login").count()


def ranked(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Order by count descending, then login; optionally keep the first rows."""
    out = df.orderBy(F.desc("count"), F.asc("login"))
    return out.limit(limit) if limit is not None else out


def member_leaderboard(events: DataFrame, members: DataFrame, limit: int = 20, event_type: str = PUSH) -> DataFrame:
    """Company members ranked by their rows of one event type; the top ``limit``.

    The member filter comes before the limit, and repeated rows each count.
    """
    return ranked(member_push_counts(events, members, event_type), limit)


MEMBER_LEADERBOARD_SQL = """
WITH m AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login
  FROM members
)
SELECT e.actor.login AS login, count(*)::BIGINT AS count
FROM repo_events e JOIN m ON e.actor.login = m.login
WHERE e.type = 'PushEvent' AND m.login <> ''
GROUP BY 1 ORDER BY count DESC, login LIMIT 20
"""


def top_pushers_per_hour(events: DataFrame, k: int = 5, event_type: str = PUSH) -> DataFrame:
    """For each archive file, the ``k`` logins with the most rows of one type."""
    counts = (
        _pushes(events, event_type)
        .where(F.col("actor.login").isNotNull())
        .groupBy("archive_file", F.col("actor.login").alias("login"))
        .count()
    )
    w = Window.partitionBy("archive_file").orderBy(F.desc("count"), F.asc("login"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("archive_file", F.col("rank").cast("int"), "login", "count")
    )


TOP_PUSHERS_PER_HOUR_SQL = """
SELECT archive_file, rank::INTEGER AS rank, login, count FROM (
  SELECT archive_file, login, count,
         row_number() OVER (PARTITION BY archive_file ORDER BY count DESC, login) AS rank
  FROM (SELECT archive_file, actor.login AS login, count(*)::BIGINT AS count
        FROM repo_events WHERE type = 'PushEvent' AND actor.login IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 5
"""


def push_event_share(events: DataFrame, event_type: str = PUSH) -> DataFrame:
    """Rows, rows of one type and their share, in one pass."""
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("type") == F.lit(event_type)).alias("pushes"),
    ).select(
        "events",
        "pushes",
        F.try_divide(F.col("pushes").cast("double"), F.col("events").cast("double")).alias("share"),
    )


PUSH_EVENT_SHARE_SQL = """
SELECT count(*)::BIGINT AS events,
       count(*) FILTER (WHERE type = 'PushEvent')::BIGINT AS pushes,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE type = 'PushEvent'))::DOUBLE / count(*) END AS share
FROM repo_events
"""


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct actor ids per event type."""
    return events.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(F.col("actor.id")).alias("actors")
    )


EVENT_TYPE_COUNTS_SQL = """
SELECT type, count(*)::BIGINT AS events, count(DISTINCT actor.id)::BIGINT AS actors
FROM repo_events GROUP BY type
"""


def members_without_activity(events: DataFrame, members: DataFrame) -> DataFrame:
    """Members with no archive row of any type under their exact login.

    The archive is first reduced to the members it mentions (a broadcast
    semi join), so only that small set is shuffled for the anti join.
    """
    roster = clean_members(members)
    active = semi_join(events.select(F.col("actor.login").alias("login")), roster, "login").distinct()
    return roster.join(active, "login", "left_anti")


MEMBERS_WITHOUT_ACTIVITY_SQL = """
SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login
FROM members
WHERE regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
EXCEPT
SELECT actor.login FROM repo_events WHERE actor.login IS NOT NULL
"""


def login_case_conflicts(events: DataFrame, members: DataFrame) -> DataFrame:
    """Roster logins equal to an archive login only when case is ignored."""
    roster = clean_members(members).select(
        F.col("login").alias("member_login"), F.lower("login").alias("folded")
    )
    accounts = (
        events.select(F.col("actor.login").alias("actor_login"))
        .where(F.col("actor_login").isNotNull())
        .distinct()
        .withColumn("folded", F.lower("actor_login"))
    )
    pairs = accounts.join(bounded_broadcast(roster), "folded")
    return pairs.where(F.col("member_login") != F.col("actor_login")).select("member_login", "actor_login")


LOGIN_CASE_CONFLICTS_SQL = """
WITH m AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login FROM members
), a AS (
  SELECT DISTINCT actor.login AS login FROM repo_events WHERE actor.login IS NOT NULL
)
SELECT m.login AS member_login, a.login AS actor_login
FROM m JOIN a ON lower(m.login) = lower(a.login)
WHERE m.login <> a.login AND m.login <> ''
"""


def member_daily_commits(events: DataFrame, members: DataFrame, event_type: str = PUSH) -> DataFrame:
    """Per member and UTC day: distinct push events and the commits they carry."""
    pushes = semi_join(
        _pushes(events, event_type).select(
            F.col("actor.login").alias("login"),
            "event_id",
            utc_date(F.col("created_at")).alias("day"),
            F.coalesce(F.col("payload.size"), F.lit(0)).alias("size"),
        ),
        clean_members(members),
        "login",
    )
    per_event = pushes.groupBy("login", "day", "event_id").agg(F.max("size").alias("size"))
    return per_event.groupBy("login", "day").agg(
        F.count(F.lit(1)).alias("pushes"), F.sum("size").cast("bigint").alias("commits")
    )


MEMBER_DAILY_COMMITS_SQL = """
WITH m AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login FROM members
), ev AS (
  SELECT DISTINCT e.actor.login AS login, (e.created_at AT TIME ZONE 'UTC')::DATE AS day, e.event_id,
         coalesce(e.payload.size, 0) AS size
  FROM repo_events e JOIN m ON e.actor.login = m.login
  WHERE e.type = 'PushEvent' AND m.login <> ''
)
SELECT login, day, count(*)::BIGINT AS pushes, sum(size)::BIGINT AS commits FROM ev GROUP BY 1, 2
"""


def repo_push_leaderboard(events: DataFrame, limit: int = 20, event_type: str = PUSH) -> DataFrame:
    """Repositories with the most distinct push events, with commits and pushers."""
    per_event = (
        _pushes(events, event_type)
        .groupBy(F.col("repo.id").alias("repo_id"), "event_id")
        .agg(
            F.max("repo.name").alias("repo_name"),
            F.max(F.coalesce(F.col("payload.size"), F.lit(0))).alias("size"),
            F.max("actor.id").alias("actor_id"),
        )
    )
    per_repo = per_event.groupBy("repo_id").agg(
        F.max("repo_name").alias("repo_name"),
        F.count(F.lit(1)).alias("pushes"),
        F.sum("size").cast("bigint").alias("commits"),
        F.count_distinct("actor_id").alias("pushers"),
    )
    top = per_repo.orderBy(F.desc("pushes"), F.asc("repo_id")).limit(limit)
    w = Window.orderBy(F.desc("pushes"), F.asc("repo_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "repo_id", "repo_name", "pushes", "commits", "pushers")


REPO_PUSH_LEADERBOARD_SQL = """
WITH ev AS (
  SELECT repo.id AS repo_id, event_id, max(repo.name) AS repo_name,
         max(coalesce(payload.size, 0)) AS size, max(actor.id) AS actor_id
  FROM repo_events WHERE type = 'PushEvent' GROUP BY 1, 2
), r AS (
  SELECT repo_id, max(repo_name) AS repo_name, count(*)::BIGINT AS pushes,
         sum(size)::BIGINT AS commits, count(DISTINCT actor_id)::BIGINT AS pushers
  FROM ev GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY pushes DESC, repo_id))::INTEGER AS rank, *
FROM r ORDER BY pushes DESC, repo_id LIMIT 20
"""


def hourly_event_type_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct actor ids per UTC hour of event time and type."""
    return events.groupBy(utc_hour(F.col("created_at")).alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(F.col("actor.id")).alias("actors")
    )


HOURLY_EVENT_TYPE_COUNTS_SQL = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, type,
       count(*)::BIGINT AS events, count(DISTINCT actor.id)::BIGINT AS actors
FROM repo_events GROUP BY 1, 2
"""


def dedup_events(events: DataFrame) -> DataFrame:
    """Each event once, as found in the earliest archive file that holds it.

    Only ids are shuffled to find the repeated ones. All other rows stay where they
    are, so no task has to hold or sort whole rows of its input; with more repeated ids than
    can be sent to every task, rows are shuffled too. Copies whose file name names
    no hour come last. A caller that keeps ``events.select("event_id")`` in memory
    spares the reading of the ids.
    """
    cols = events.columns
    place = F.coalesce(archive_file_rank(F.col("archive_file")).cast("bigint"), F.lit(2**62))
    ids = events.select("event_id").withColumnRenamed("event_id", "repeated").repartition("repeated").groupBy("repeated")
    repeated = bounded_broadcast(store(ids.agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("repeated"), "repeated-events"), 4_000_000)
    same = F.col("event_id").eqNullSafe(F.col("repeated"))
    copies = events.join(repeated, same, "left_semi").groupBy("event_id").agg(F.min_by(F.struct(*cols), place).alias("row"))
    return events.join(repeated, same, "left_anti").union(copies.select("row.*"))


DEDUP_REPO_EVENTS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY CAST(regexp_extract(archive_file, '^(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE),
             CAST(regexp_extract(archive_file, '^\\d{4}-\\d{2}-\\d{2}-(\\d+)', 1) AS INTEGER)) AS rk
  FROM repo_events)
WHERE rk = 1
"""


def late_event_report(events: DataFrame) -> DataFrame:
    """Per archive file: rows, rows older than the file's hour, largest delay."""
    start = archive_file_start(F.col("archive_file"))
    lag_minutes = (F.unix_micros(start) - F.unix_micros(F.col("created_at"))) / F.lit(60_000_000.0)
    late = F.col("created_at") < start
    return events.groupBy("archive_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag_minutes)).alias("max_late_minutes"),
    )


LATE_EVENT_REPORT_SQL = """
WITH e AS (
  SELECT archive_file, created_at,
         (strptime(regexp_extract(archive_file, '^(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d')
          + to_hours(CAST(regexp_extract(archive_file, '^\\d{4}-\\d{2}-\\d{2}-(\\d+)', 1) AS BIGINT))) AS start_naive
  FROM repo_events
)
SELECT archive_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (created_at AT TIME ZONE 'UTC') < start_naive)::BIGINT AS late_rows,
       max(epoch_us(start_naive) - epoch_us(created_at AT TIME ZONE 'UTC'))
         FILTER (WHERE (created_at AT TIME ZONE 'UTC') < start_naive) / 60000000.0 AS max_late_minutes
FROM e GROUP BY 1
"""


def register_membership_function(
    spark: SparkSession, members: DataFrame, name: str = "is_member", max_rows: int = 2_000_000
) -> str:
    """Register ``name(login) -> boolean`` for SQL: true for an exact roster login.

    The function is a SQL function over a temporary view of the cleaned
    roster (``<name>_roster``), so SQL text such as
    ``WHERE is_member(actor.login)`` is planned by Catalyst as a semi join --
    no Python runs per row. The view carries a broadcast hint when the roster
    is within ``max_rows``. Null, and any login not on the roster, give false.
    """
    view = f"{name}_roster"
    bounded_broadcast(clean_members(members), max_rows).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(login STRING) RETURNS BOOLEAN "
        f"RETURN EXISTS (SELECT 1 FROM {view} r WHERE r.login = {name}.login)"
    )
    return name


def member_rows_via_function(events: DataFrame, function_name: str = "is_member") -> DataFrame:
    """Archive rows whose actor login passes a registered membership function."""
    return events.where(F.expr(f"{function_name}(actor.login)")).select(
        "event_id", F.col("actor.login").alias("login"), "type"
    )


MEMBER_FILTER_UDF_SQL = """
WITH m AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login FROM members
)
SELECT e.event_id, e.actor.login AS login, e.type
FROM repo_events e JOIN m ON e.actor.login = m.login WHERE m.login <> ''
"""


def heavy_actors(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Logins with at least ``share`` of all archive rows, with their counts.

    Counts per login are combined map-side, so the shuffle carries one row per
    login and input split. The threshold comes from the table's row count,
    a single number computed first.
    """
    total = events.count()
    return (
        events.where(F.col("actor.login").isNotNull())
        .groupBy(F.col("actor.login").alias("login"))
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") >= F.lit(total * share))
        .select("login", F.col("c").cast("double").alias("est_events"))
    )


APPROX_TOP_ACTORS_SQL = """
SELECT actor.login AS login, count(*)::DOUBLE AS est_events
FROM repo_events WHERE actor.login IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM repo_events)
"""


def approx_distinct_actors_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actor ids per UTC hour."""
    return events.groupBy(utc_hour(F.col("created_at")).alias("hour")).agg(
        F.approx_count_distinct(F.col("actor.id"), rsd).cast("double").alias("actors_est")
    )


def redelivered_events(events: DataFrame) -> DataFrame:
    """Events found in more than one archive file: first and last file and the gap.

    Copies inside one file are not re-deliveries. ``hours_between`` is the
    distance between the first and last file's start hour.
    """
    rank = archive_file_rank(F.col("archive_file"))
    per_event = events.groupBy("event_id").agg(
        F.count_distinct("archive_file").alias("files"),
        F.min_by("archive_file", rank).alias("first_file"),
        F.max_by("archive_file", rank).alias("last_file"),
        (F.max(rank) - F.min(rank)).cast("bigint").alias("hours_between"),
    )
    return per_event.where(F.col("files") > 1)


REDELIVERED_EVENTS_SQL = """
WITH r AS (
  SELECT event_id, archive_file,
         epoch(CAST(regexp_extract(archive_file, '^(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) / 3600
           + CAST(regexp_extract(archive_file, '^\\d{4}-\\d{2}-\\d{2}-(\\d+)', 1) AS INTEGER) AS rk
  FROM repo_events
)
SELECT event_id, count(DISTINCT archive_file)::BIGINT AS files, arg_min(archive_file, rk) AS first_file,
       arg_max(archive_file, rk) AS last_file, (max(rk) - min(rk))::BIGINT AS hours_between
FROM r GROUP BY 1 HAVING count(DISTINCT archive_file) > 1
"""


def actor_sessions(events: DataFrame, gap_minutes: int = 30, piece_hours: int = 1) -> DataFrame:
    """Bursts of activity per account: a new session starts after an idle gap.

    Events are taken once per event_id; per login they are ordered by
    created_at (then event_id), and an event more than ``gap_minutes`` after
    the previous one of the same login opens a new session. One row per
    (login, session): session number (1-based), start, end, events, pushes.

    A window partitioned by login would give the automation account's share
    of the archive to one task. Instead each login's events are cut into
    pieces of ``piece_hours`` of event time (a key computed from the data, so
    the cut is the same on every recomputation) and the rows are shuffled and sorted
    once by (login, piece). Each piece is summed up at once as its bursts, of which
    it has few however many events it holds; bursts that no idle gap parts are then joined up.
    """
    gap = gap_minutes * 60_000_000
    t = F.unix_micros("created_at")
    piece = F.floor(t / F.lit(piece_hours * 3_600_000_000)).alias("piece")
    rows = events.where(F.col("actor.login").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("actor.login").alias("login"), piece, "event_id", "created_at", "type"
    )
    in_piece = Window.partitionBy("login", "piece").orderBy("created_at", "event_id", "type")
    event = F.struct("created_at", "event_id", "type")
    rows = rows.withColumn("last", F.lag(event).over(in_piece))
    idle = F.coalesce(t - F.unix_micros("last.created_at") > F.lit(gap), F.lit(False)).cast("long")
    rows = rows.select("*", F.sum(idle).over(in_piece).alias("burst"), (~event.eqNullSafe(F.col("last"))).alias("new"))
    bursts = rows.groupBy("login", "piece", "burst").agg(
        F.min("created_at").alias("start"),
        F.max("created_at").alias("end"),
        F.count_if("new").alias("events"),
        F.count_if(F.col("new") & (F.col("type") == F.lit(PUSH))).alias("pushes"),
    )
    by_time = Window.partitionBy("login").orderBy("start")
    opens = F.coalesce(F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_time)) > F.lit(gap), F.lit(True)).cast("long")
    sessions = bursts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time))
    return sessions.groupBy("login", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("pushes").alias("pushes"),
    )


ACTOR_SESSIONS_SQL = """
WITH a AS (
  SELECT DISTINCT actor.login AS login, event_id, created_at, type FROM repo_events WHERE actor.login IS NOT NULL
), g AS (
  SELECT *, lag(created_at) OVER (PARTITION BY login ORDER BY created_at, event_id) AS prev FROM a
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY login ORDER BY created_at, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT login, session::BIGINT AS session, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE type = 'PushEvent')::BIGINT AS pushes
FROM s GROUP BY 1, 2
"""
