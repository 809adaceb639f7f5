"""Profiles of raw text: keyword lines and the ragged client-id log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import histogram_equal_width
from quarry.session import shared_dir


def keyword_line_report(lines: DataFrame, keyword: str = "license", column: str = "line") -> DataFrame:
    """All lines and the lines containing ``keyword`` (case-sensitive substring)."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(column).contains(F.lit(keyword))).alias("matching"),
    )


KEYWORD_LINE_REPORT_SQL = """
SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE contains(line, 'license'))::BIGINT AS matching
FROM text_lines
"""


def id_tokens(log: DataFrame, column: str = "line") -> DataFrame:
    """One row per non-empty token of the log: ``token`` text and ``id`` (null if bad).

    Lines split at ','; each token is stripped of spaces at both ends and
    empty tokens are skipped. A token of ASCII digits (leading zeros allowed)
    that fits a signed 64-bit integer is an id; anything else is bad.
    """
    tokens = log.select(F.explode(F.split(F.col(column), ",", -1)).alias("raw"))
    tokens = tokens.select(F.btrim(F.col("raw"), F.lit(" ")).alias("token")).where(F.length("token") > 0)
    as_id = F.when(F.col("token").rlike(r"^[0-9]+\z"), F.expr("try_cast(token AS BIGINT)"))
    return tokens.select("token", as_id.alias("id"))


def client_ids(log: DataFrame, column: str = "line") -> DataFrame:
    """Valid ids of the log, repeats kept."""
    return id_tokens(log, column).where(F.col("id").isNotNull()).select("id")


_IDS_SQL = """
ids AS (
  SELECT trim(tok, ' ') AS token FROM (SELECT unnest(string_split(line, ',')) AS tok FROM id_log)
), valid AS (
  SELECT TRY_CAST(token AS BIGINT) AS id, token FROM ids WHERE token <> ''
)"""


def id_log_profile(log: DataFrame, column: str = "line") -> DataFrame:
    """Counts, distinct count and summary statistics of the logged ids, in one pass."""
    t = id_tokens(log, column)
    idd = F.col("id").cast("double")
    return t.agg(
        F.count("id").alias("ids"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("bad_tokens"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.col("id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_id"),
        F.avg(idd).alias("mean"),
        F.var_pop(idd).alias("variance"),
        F.stddev_pop(idd).alias("stddev"),
    )


ID_LOG_PROFILE_SQL = f"""
WITH {_IDS_SQL},
good AS (SELECT id FROM valid WHERE regexp_matches(token, '^[0-9]+$') AND id IS NOT NULL)
SELECT (SELECT count(*) FROM good)::BIGINT AS ids,
       (SELECT count(DISTINCT id) FROM good)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM valid WHERE NOT (regexp_matches(token, '^[0-9]+$') AND id IS NOT NULL))::BIGINT AS bad_tokens,
       (SELECT min(id) FROM good) AS min_id, (SELECT max(id) FROM good) AS max_id,
       (SELECT sum(id)::DECIMAL(38,0) FROM good) AS sum_id,
       (SELECT avg(id::DOUBLE) FROM good) AS mean,
       (SELECT var_pop(id::DOUBLE) FROM good) AS variance,
       (SELECT stddev_pop(id::DOUBLE) FROM good) AS stddev
"""


def id_histogram_equal_width(log: DataFrame, n: int = 3, column: str = "line") -> DataFrame:
    """Equal-width histogram of the logged ids from the smallest to the largest."""
    return histogram_equal_width(client_ids(log, column), "id", n)


def client_id_counts(log: DataFrame, column: str = "line") -> DataFrame:
    """Distinct ids with how often each was logged."""
    return client_ids(log, column).groupBy(F.col("id").alias("client_id")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


CLIENT_ID_COUNTS_SQL = f"""
WITH {_IDS_SQL}
SELECT id AS client_id, count(*)::BIGINT AS occurrences FROM valid
WHERE regexp_matches(token, '^[0-9]+$') AND id IS NOT NULL GROUP BY 1
"""


def divisible_id_pairs(log: DataFrame, column: str = "line", block: int = 1 << 17) -> DataFrame:
    """Ordered pairs of distinct ids where the divisor divides the dividend.

    Every number up to an id's square root is tried as a divisor, in blocks of
    ``block`` that are dealt over the tasks; each one found gives two divisors,
    which are looked up among the ids by an equi-join. No number need be tried
    beyond the id's quotient by the smallest id: of a divisor and its quotient,
    the smaller one is never above that. So the work grows with the number of
    ids and not with its square. 0 divides nothing, and is the dividend of every
    other id.
    """
    shared_dir(log.sparkSession)
    ids = client_ids(log, column).distinct().checkpoint()
    nonzero = ids.where("id <> 0")
    smallest = nonzero.agg(F.min("id")).first()[0] or 1
    root = F.least(F.floor(F.sqrt(F.col("id").cast("double"))) + 1, F.expr(f"id div {smallest}L"))
    blocks = nonzero.select("id", root.alias("root"), F.explode(F.sequence(F.lit(1).cast("bigint"), root, F.lit(block).cast("bigint"))).alias("start"))
    tried = blocks.repartition("id", "start").select("id", F.explode(F.expr(f"sequence(start, least(start + {block - 1}, root))")).alias("x"))
    found = tried.where("id % x = 0 and x <= id div x").select(F.col("id").alias("dividend"), F.explode(F.expr("array_distinct(array(x, id div x))")).alias("divisor"))
    pairs = found.where("divisor <> dividend").join(nonzero.select(F.col("id").alias("divisor")), "divisor").select("dividend", "divisor")
    if ids.where("id = 0").take(1):
        pairs = pairs.unionByName(nonzero.select(F.lit(0).cast("bigint").alias("dividend"), F.col("id").alias("divisor")))
    return pairs


DIVISIBLE_ID_PAIRS_SQL = f"""
WITH {_IDS_SQL},
d AS (SELECT DISTINCT id FROM valid WHERE regexp_matches(token, '^[0-9]+$') AND id IS NOT NULL)
SELECT a.id AS dividend, b.id AS divisor FROM d a JOIN d b
ON a.id <> b.id AND b.id <> 0 AND a.id % b.id = 0
"""


ID_HISTOGRAM_EQUAL_WIDTH_SQL = f"""
WITH {_IDS_SQL},
good AS (SELECT id::DOUBLE AS v FROM valid WHERE regexp_matches(token, '^[0-9]+$') AND id IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 3 END AS nb FROM good),
edges AS (SELECT i AS bucket, lo + i * ((hi - lo) / nb) AS lower,
                 CASE WHEN i = nb - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / nb) END AS upper, nb
          FROM b, range(0, 3) r(i) WHERE i < nb AND lo IS NOT NULL)
SELECT e.bucket::INTEGER AS bucket, e.lower, e.upper,
       (SELECT count(*) FROM good g WHERE g.v >= e.lower AND (g.v < e.upper OR e.bucket = e.nb - 1))::BIGINT AS count
FROM edges e
"""
