"""Streaming jobs over arriving files of archive events, ledger loads and raw lines.

Sources are folders of Parquet files read with a declared schema; every
query keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed batch. Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writers that
overwrite a folder named after the batch id, so a replayed batch replaces
its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quarry.functions.time import archive_file_rank, parse_date
from quarry.operators.joins import bounded_broadcast
from quarry.plans.activity import dedup_events
from quarry.plans.promotions import LEDGER_OUT, sales_and_gifts
from quarry.session import store
from quarry.sources.events import classify_event_lines
from quarry.sources.members import clean_members
from quarry.sources.schemas import EVENT_ROW_SCHEMA, LEDGER_SCHEMA, REPO_EVENT_SCHEMA

EVENT_LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())])
LOAD_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("load_date", T.StringType())])

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 86_400_000_000


def _read(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Late-data accounting. Spark's own watermark drops late rows silently; these
# two jobs must also count what they drop, so they apply the watermark rule
# themselves, per arriving unit (an archive hour, a daily load): for unit u,
# W(u) = (largest event time of all units ranked before u) - delay, and a row
# whose window ends at or before W(u) is dropped. A micro-batch may hold
# several units, and one unit may span several files and batches; W(u) only
# looks at strictly earlier units, so the result is the same however files
# are grouped into batches. Each batch writes its per-window partial counts
# and the largest event time of each unit it saw (its marks) under its batch
# id; the marks of earlier batches are small (one row per unit).


class _LateAwareWindows:
    def __init__(self, root, window_micros, delay_micros, event_col, unit_col, unit_rank, measures):
        self.root = root
        self.window = window_micros
        self.delay = delay_micros
        self.event_col = event_col
        self.unit_col = unit_col
        self.unit_rank = unit_rank
        self.measures = measures
        self.marks = None
        self.marks_upto = None

    def earlier_marks(self, spark: SparkSession, batch_id: int) -> list[tuple[int, int]]:
        """(unit rank, largest event time) of every unit seen before ``batch_id``."""
        if self.marks is None or self.marks_upto != batch_id - 1:
            stored = _read_batches(spark, f"{self.root}/marks", "unit_rank bigint, unit_max bigint, batch_id bigint")
            rows = stored.where(F.col("batch_id") < batch_id).groupBy("unit_rank").agg(F.max("unit_max")).collect()
            self.marks = [(r[0], r[1]) for r in rows]
        return self.marks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self.earlier_marks(spark, batch_id)
        ev = F.unix_micros(F.col(self.event_col))
        rank = self.unit_rank(F.col(self.unit_col)).cast("bigint")
        units = batch.groupBy(self.unit_col).agg(F.max(ev).alias("unit_max")).select(
            self.unit_col, rank.alias("unit_rank"), "unit_max"
        )
        units = units.persist()
        seen = spark.createDataFrame(earlier, "unit_rank bigint, unit_max bigint")
        ranked = units.select(F.lit(True).alias("current"), self.unit_col, "unit_rank", "unit_max").unionByName(
            seen.select(F.lit(False).alias("current"), F.lit(None).cast("string").alias(self.unit_col), "unit_rank", "unit_max")
        )
        before = Window.orderBy("unit_rank").rangeBetween(Window.unboundedPreceding, -1)
        prior = ranked.select("current", self.unit_col, F.max("unit_max").over(before).alias("prior_max")).where("current")
        start = ev - F.pmod(ev, F.lit(self.window))
        late = F.coalesce(start + F.lit(self.window) <= F.col("prior_max") - F.lit(self.delay), F.lit(False))
        # One row per unit of this batch (at most maxFilesPerTrigger rows).
        # Rows that name no unit are kept and never late.
        known = prior.where(F.col(self.unit_col).isNotNull()).select(self.unit_col, "prior_max")
        tagged = batch.join(F.broadcast(known), self.unit_col, "left")
        tagged = tagged.select("*", start.alias("window_start_us"), late.alias("late"))
        partial = tagged.groupBy("window_start_us").agg(*self.measures(F.col("late")))
        partial.write.mode("overwrite").parquet(f"{self.root}/partials/batch_id={batch_id}")
        mine = [(r.unit_rank, r.unit_max) for r in units.where("unit_rank is not null").collect()]
        units.unpersist()
        spark.createDataFrame(mine, "unit_rank bigint, unit_max bigint").write.mode("overwrite").parquet(
            f"{self.root}/marks/batch_id={batch_id}"
        )
        merged = dict(earlier)
        for r, m in mine:
            merged[r] = m if r not in merged else max(merged[r], m)
        self.marks, self.marks_upto = sorted(merged.items()), batch_id


def _push_measures(late):
    push = F.col("type") == F.lit("PushEvent")
    kept = push & ~late
    return [
        F.count_if(kept).alias("pushes"),
        F.coalesce(F.sum(F.when(kept, F.coalesce(F.col("payload.size"), F.lit(0)))), F.lit(0)).alias("commits"),
        F.count_if(push & late).alias("dropped"),
    ]


def stream_hourly_push_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, delay_hours: int = 2, files_per_batch: int = 24,
) -> DataFrame:
    """Hourly push and commit counts by event time, late rows dropped and counted.

    Every row advances event time (not only pushes); only pushes are counted.
    Returns the final per-window result assembled from the committed batches.
    """
    events = _read(spark, source, REPO_EVENT_SCHEMA, files_per_batch)
    writer = _LateAwareWindows(
        sink, _HOUR_MICROS, delay_hours * _HOUR_MICROS, "created_at", "archive_file", archive_file_rank, _push_measures
    )
    stream = events.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    _run(stream.start())
    return hourly_push_result(spark, sink)


def hourly_push_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = spark.read.parquet(f"{sink}/partials")
    agg = parts.groupBy("window_start_us").agg(
        F.sum("pushes").cast("bigint").alias("pushes"),
        F.sum("commits").cast("bigint").alias("commits"),
        F.sum("dropped").cast("bigint").alias("dropped"),
    )
    return agg.where(F.col("pushes") > 0).select(
        F.timestamp_micros("window_start_us").alias("window_start"),
        F.timestamp_micros(F.col("window_start_us") + F.lit(_HOUR_MICROS)).alias("window_end"),
        "pushes",
        "commits",
        "dropped",
    )


def _load_rank(load_date):
    """Day number of a 'yyyy-MM-dd' load date."""
    return F.unix_date(parse_date(load_date))


def _spend_measures(late):
    kept = ~late
    return [
        F.count_if(kept).alias("rows"),
        F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("spend"),
        F.count_if(late).alias("dropped"),
    ]


def stream_daily_spend(
    spark: SparkSession, source: str, sink: str, checkpoint: str, delay_days: int = 3, files_per_batch: int = 8,
) -> DataFrame:
    """Daily spend by sale date over arriving loads, days closed ``delay_days`` behind."""
    loads = _read(spark, source, LOAD_SCHEMA, files_per_batch)
    sale_day = F.try_to_timestamp(F.concat(F.col("tx_date"), F.lit(" 00:00:00Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    rows = loads.select("*", sale_day.alias("sale_day"))
    writer = _LateAwareWindows(
        sink, _DAY_MICROS, delay_days * _DAY_MICROS, "sale_day", "load_date", _load_rank, _spend_measures
    )
    stream = rows.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    _run(stream.start())
    parts = spark.read.parquet(f"{sink}/partials")
    agg = parts.groupBy("window_start_us").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("spend").cast("decimal(38,2)").alias("spend"),
        F.sum("dropped").cast("bigint").alias("dropped"),
    )
    day = F.date_from_unix_date((F.col("window_start_us") / F.lit(_DAY_MICROS)).cast("int"))
    return agg.where(F.col("rows") > 0).select(F.date_format(day, "yyyy-MM-dd").alias("tx_date"), "rows", "spend", "dropped")


def stream_member_push_totals(
    spark: SparkSession,
    source: str,
    members: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Running member push leaderboard, rewritten complete after every batch.

    A streaming aggregation in complete mode keeps the per-login counts in
    Spark's state store; the roster is the static side of a stream-static
    semi join, broadcast when its size is within the checked bound. Each
    batch's full ranking gets a folder of its own, and readers take the newest
    one, so they never find it half-written.
    """
    roster = bounded_broadcast(clean_members(members))
    pushes = (
        _read(spark, source, REPO_EVENT_SCHEMA, files_per_batch)
        .where(F.col("type") == F.lit("PushEvent"))
        .select(F.col("actor.login").alias("login"))
        .join(roster, "login", "left_semi")
    )
    counts = pushes.groupBy("login").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    _run(query.start())
    rankings = spark.read.schema("login string, count bigint, batch_id bigint").parquet(sink)
    newest = rankings.agg(F.max("batch_id")).first()[0]
    return rankings.where(F.col("batch_id") == newest).select("login", "count")


def _passed_within(sink: str, ids: DataFrame, batch_id: int) -> DataFrame:
    """Event ids in ``sink`` from before ``batch_id``, from the smallest to the largest of ``ids``."""
    lowest, highest = ids.agg(F.min("event_id"), F.max("event_id")).first()
    passed = _read_batches(ids.sparkSession, sink, "event_id bigint, batch_id bigint")
    return passed.where((F.col("batch_id") < batch_id) & F.col("event_id").between(lowest, highest)).select("event_id")


def stream_event_dedup(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Pass each event id once, at its first arrival.

    Within a batch the copy from the earliest archive file passes, whatever
    number of files a batch takes; ids that earlier batches passed are then
    dropped. Re-deliveries may come arbitrarily late, so every earlier batch counts,
    but only ids between the smallest and the largest of this batch can be among its own.
    Archives number events as they happen, so Parquet's statistics spare most of the
    earlier files. Ids are compared with ids, and whole rows need no shuffle.
    A batch that is run again replaces its own output.
    """

    def pass_first(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("event_id").persist()  # read once, also for dedup_events
        again = store(ids.join(_passed_within(sink, ids, batch_id), "event_id", "left_semi").distinct(), "passed-events")
        firsts = dedup_events(batch)
        ids.unpersist()
        new = firsts.join(bounded_broadcast(again, 4_000_000), "event_id", "left_anti").select(*REPO_EVENT_SCHEMA.fieldNames())
        new.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    events = _read(spark, source, REPO_EVENT_SCHEMA, files_per_batch)
    query = events.writeStream.foreachBatch(pass_first).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    _run(query.start())
    return spark.read.schema(REPO_EVENT_SCHEMA).parquet(sink).select(*REPO_EVENT_SCHEMA.fieldNames())


def stream_promotion_ledger(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Discount and gift rules applied to arriving ledger rows, appended once each."""
    loads = _read(spark, source, LOAD_SCHEMA, files_per_batch)
    promoted = sales_and_gifts(loads).select(*LEDGER_OUT)
    query = (
        promoted.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    _run(query.start())
    return spark.read.parquet(sink)


def stream_ingest_event_lines(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Judge arriving raw lines; good rows and quarantined lines go to one file sink.

    The sink is partitioned by ``status``; reading the sink folder (not a
    partition folder) goes through the file sink's commit log, so only
    committed batches are visible. Returns the typed good rows.
    """
    lines = _read(spark, source, EVENT_LINE_SCHEMA, files_per_batch)
    classified = classify_event_lines(lines)
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    out = classified.select(
        *EVENT_ROW_SCHEMA.fieldNames(), F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", status.alias("status")
    )
    query = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    _run(query.start())
    return spark.read.parquet(sink).where(F.col("status") == "good").select(*EVENT_ROW_SCHEMA.fieldNames())


def streamed_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """Quarantined lines of :func:`stream_ingest_event_lines`: file_name, line, reason."""
    return spark.read.parquet(sink).where(F.col("status") == "bad").select("file_name", "line", "reason")
