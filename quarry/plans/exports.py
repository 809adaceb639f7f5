"""File-to-file entry points."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import semi_join
from quarry.plans.activity import ranked
from quarry.plans.publish import read_format, write_format
from quarry.sources.events import push_lines
from quarry.sources.members import clean_members
from quarry.sources.text import read_lines


def leaderboard_export(
    spark: SparkSession, archive: str, roster: str, output: str, fmt: str, event_type: str = "PushEvent"
) -> DataFrame:
    """Full member ranking of one event type, from raw archive lines to files.

    Reads every file below ``archive`` as JSON lines and the roster file as
    one login per line, counts matching lines per member, and writes the
    ranking (count descending, then login) in ``fmt``. Fails if ``output``
    already exists. Returns the written ranking, read back.
    """
    members = clean_members(read_lines(spark, roster), "line")
    counts = semi_join(push_lines(read_lines(spark, archive), event_type), members, "login").groupBy("login").count()
    write_format(ranked(counts), output, fmt)
    return ranked(read_format(spark, output, fmt, "login string, count bigint"))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m quarry.plans.exports ARCHIVE ROSTER OUTPUT FORMAT``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("archive")
    parser.add_argument("roster")
    parser.add_argument("output")
    parser.add_argument("format", choices=["json", "csv", "parquet", "orc"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("leaderboard-export").getOrCreate()
    leaderboard_export(spark, args.archive, args.roster, args.output, args.format).agg(F.count("*")).first()


if __name__ == "__main__":
    main()
