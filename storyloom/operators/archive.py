"""Parsing, validation, periods and ordering of the raw archive.

The archive stores its day as ``yyyyMMdd`` and its crawl time as
``yyyyMMddHHmmss`` strings.  Rows whose strings are not exact, real calendar
values are set aside (quarantined) with a reason instead of failing the job.
Periods are derived from the days that have valid articles: one per day, or
one per ISO week.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyloom.session import maybe_broadcast, scratch_path


def _digits(c: Column, n: int) -> Column:
    return (F.length(c) == n) & c.rlike(r"^[0-9]+\z")


def _int(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parsed_day(raw: Column) -> Column:
    """The calendar day of a strict ``yyyyMMdd`` string, else null."""
    ts = F.try_make_timestamp_ntz(
        years=_int(raw, 1, 4),
        months=_int(raw, 5, 2),
        days=_int(raw, 7, 2),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return F.when(_digits(raw, 8), ts.cast("date"))


def parsed_timestamp(raw: Column) -> Column:
    """The zone-less timestamp of a strict ``yyyyMMddHHmmss`` string, else null."""
    ts = F.try_make_timestamp_ntz(
        years=_int(raw, 1, 4),
        months=_int(raw, 5, 2),
        days=_int(raw, 7, 2),
        hours=_int(raw, 9, 2),
        mins=_int(raw, 11, 2),
        secs=_int(raw, 13, 2),
    )
    in_range = (_int(raw, 9, 2) <= 23) & (_int(raw, 11, 2) <= 59) & (_int(raw, 13, 2) <= 59)
    return F.when(_digits(raw, 14) & in_range, ts)


def with_parsed_dates(raw: DataFrame) -> DataFrame:
    """Add ``_day`` and ``_ts``, the parsed values (null when malformed)."""
    return raw.withColumn("_day", parsed_day(F.col("date"))).withColumn(
        "_ts", parsed_timestamp(F.col("dttm"))
    )


ARTICLE_COLUMNS = ["id", "day", "date", "title", "source", "code", "content"]


def parse_archive(raw: DataFrame) -> DataFrame:
    """Valid archive rows, renamed: id, day, date, title, source, code, content.

    ``day`` comes from the stored day string and ``date`` from the crawl
    timestamp; nothing else is changed.
    """
    p = with_parsed_dates(raw)
    return p.where(F.col("_day").isNotNull() & F.col("_ts").isNotNull()).select(
        "id",
        F.col("_day").alias("day"),
        F.col("_ts").alias("date"),
        F.col("titl").alias("title"),
        F.col("sour").alias("source"),
        F.col("cod2").alias("code"),
        F.col("data").alias("content"),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be parsed: id, reason ('date', 'dttm', 'both'), raw values."""
    p = with_parsed_dates(raw)
    bad_day = F.col("_day").isNull()
    bad_ts = F.col("_ts").isNull()
    reason = (
        F.when(bad_day & bad_ts, "both").when(bad_day, "date").otherwise("dttm")
    )
    return p.where(bad_day | bad_ts).select(
        "id",
        reason.alias("reason"),
        F.col("date").alias("raw_date"),
        F.col("dttm").alias("raw_dttm"),
    )


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    text = str(value).replace("-", "")
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"not a day: {value!r}")
    return _dt.datetime.strptime(text, "%Y%m%d").date()


def filter_day_range(articles: DataFrame, start, end) -> DataFrame:
    """Articles whose ``day`` lies in [start, end], both ends inclusive."""
    return articles.where(F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end))))


def filter_raw_day_range(raw: DataFrame, start, end) -> DataFrame:
    """Restrict the raw archive to a day range on the stored string column.

    Strict day strings compare like the days they name, so this filter is
    pushed down to the Parquet scan; exact validation still follows.
    """
    lo = as_date(start).strftime("%Y%m%d")
    hi = as_date(end).strftime("%Y%m%d")
    return raw.where((F.col("date") >= lo) & (F.col("date") <= hi))


def with_period(articles: DataFrame, grain: str) -> DataFrame:
    """Articles with ``period_start``: their day, or the Monday of their week."""
    start = F.col("day") if grain == "day" else F.trunc("day", "week")
    return articles.withColumn("period_start", start)


def distinct_days(articles: DataFrame) -> DataFrame:
    """One row per day with valid articles, ascending: day, n_articles."""
    return articles.groupBy("day").agg(F.count(F.lit(1)).alias("n_articles")).orderBy("day")


def _label(c: Column) -> Column:
    return F.date_format(c, "yyyyMMdd")


def daily_periods(articles: DataFrame) -> DataFrame:
    """One single-day period per observed day: period_start, period_end, label."""
    days = articles.select("day").distinct()
    return days.select(
        F.col("day").alias("period_start"),
        F.col("day").alias("period_end"),
        _label(F.col("day")).alias("label"),
    )


def weekly_periods(articles: DataFrame) -> DataFrame:
    """One period per ISO week (with its year) from first to last observed day."""
    return (
        articles.select("day")
        .distinct()
        .groupBy(F.trunc("day", "week").alias("week_monday"))
        .agg(F.min("day").alias("period_start"), F.max("day").alias("period_end"))
        .withColumn(
            "label",
            F.concat(_label(F.col("period_start")), F.lit("-"), _label(F.col("period_end"))),
        )
    )


def weekly_periods_legacy(articles: DataFrame) -> DataFrame:
    """Weekly periods in the legacy form, for tables made the old way.

    A period starts at each observed day whose ISO week number, ignoring the
    year, differs from the previous observed day's, and a final period of a
    single day is dropped.  The window runs over the distinct observed days,
    a table of at most a few thousand rows.
    """
    days = articles.select("day").distinct()
    order = Window.orderBy("day")
    marked = days.withColumn("week", F.weekofyear("day")).withColumn(
        "is_new",
        F.when(F.lag("week").over(order).isNull(), 1)
        .when(F.lag("week").over(order) != F.col("week"), 1)
        .otherwise(0),
    )
    grouped = marked.withColumn("period_no", F.sum("is_new").over(order))
    periods = grouped.groupBy("period_no").agg(
        F.min("day").alias("period_start"), F.max("day").alias("period_end")
    )
    last = Window.orderBy(F.desc("period_no"))
    return (
        periods.withColumn("is_last", F.row_number().over(last) == 1)
        .where(~(F.col("is_last") & (F.col("period_start") == F.col("period_end"))))
        .select("period_start", "period_end")
    )


def assign_weekly_periods(articles: DataFrame) -> DataFrame:
    """Each article with the ISO-week period that contains its day.

    The period table has one row per week, so it is joined as a broadcast
    after a size check; the article side is never shuffled.
    """
    periods = weekly_periods(articles).select("week_monday", "period_start", "period_end")
    return (
        articles.withColumn("week_monday", F.trunc("day", "week"))
        .join(maybe_broadcast(periods), "week_monday")
        .drop("week_monday")
    )


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Gapless rank from 1 within each ``group`` value in ``order``.

    A single hot group (one news day can hold a large share of all rows)
    must not land in one task, so rows are range-partitioned on the group and
    the full order, numbered locally within each slice, and shifted by the
    row counts of the earlier slices of the same group.  The numbered slices
    are written once to the shared checkpoint folder, so the counts and the
    local numbers come from the same slicing even though range bounds are
    sampled.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(parts, *[F.col(group)] + order).withColumn(
        "_slice", F.spark_partition_id()
    )
    local = sliced.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_slice", group).orderBy(*order)),
    )
    path = scratch_path(spark, "rank-slices")
    local.write.parquet(path)
    local = spark.read.parquet(path)
    counts = local.groupBy("_slice", group).agg(F.max("_local").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(group)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_slice", group, "_offset")
    return (
        local.join(maybe_broadcast(offsets), ["_slice", group])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_slice", "_local", "_offset")
    )


def order_articles_in_period(articles: DataFrame) -> DataFrame:
    """Number the articles of each day in publication order (date, then id)."""
    ranked = rank_within(
        articles.select("id", F.col("day").alias("period_start"), "date"),
        "period_start",
        [F.col("date"), F.col("id")],
    )
    return ranked.select("id", "period_start", "date", "rank")
