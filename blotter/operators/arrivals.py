"""How the feed fills up and changes as deliveries arrive: restated arrest
rates, shifts in category values and estimates of months still incomplete.

Each report reduces the feed to counts per month first; windows and calendars
then run on those few rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.rates import PERCENT_TYPE, percent_half_up
from blotter.functions.timefmt import parse_feed_time
from blotter.operators.versions import version_spans

DRIFT_COLUMNS = ("primary_type", "description", "location_description", "fbi_code")


def month_start(time: Column | str) -> Column:
    """The first day of the month of a time."""
    return F.trunc(F.to_date(time), "MM")


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def arrest_rate_restatements(feed: DataFrame) -> DataFrame:
    """Arrest rate of each year as it was known at the end of every month.

    A version counts from the month it arrives in to the month before a newer
    one replaces it, so it adds one row to the first and takes one from the
    other; running sums over these give every month without copying incidents.
    """
    spans = version_spans(feed.select("id", "updated_on", "received_at", "year", "arrest"))
    arrested = F.when(F.col("arrest"), 1).otherwise(0)
    steps = F.array(
        F.struct(month_start("received_at").alias("month"), F.lit(1).alias("n"), arrested.alias("arrests")),
        F.struct(month_start("valid_to").alias("month"), F.lit(-1).alias("n"), (-arrested).alias("arrests")),
    )
    changes = (
        spans.select("year", F.inline(steps)).filter(F.col("month").isNotNull())
        .groupBy("year", "month").agg(F.sum("n").alias("n"), F.sum("arrests").alias("arrests"))
    )
    by_year = Window.partitionBy("year").orderBy("month")
    last = feed.agg(month_start(F.max("received_at"))).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_year), -1), last)
    months = changes.select(
        "year", "month", until.alias("until"), F.sum("n").over(by_year).alias("incidents"), F.sum("arrests").over(by_year).alias("arrests")
    ).filter(F.col("incidents") > 0).select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month"), "year", "incidents", "arrests",
        percent_half_up(F.col("arrests"), F.col("incidents")).alias("arrest_percentage"),
    )
    by_year = Window.partitionBy("year").orderBy("snapshot_month")
    follows = F.lag("snapshot_month").over(by_year) == F.add_months("snapshot_month", -1)
    change = F.when(follows, F.col("arrest_percentage") - F.lag("arrest_percentage").over(by_year))
    return months.select("*", change.cast(PERCENT_TYPE).alias("change"))


def feed_drift_by_month(feed: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS, months: int = 12) -> DataFrame:
    """Per month of arrival and column: versions, values never seen before, and
    the total variation distance between the month's values and those of the
    ``months`` before it (0: equal shares, 1: no value in common).

    Only values of the month itself are looked up in the earlier ones: shares
    sum to one, so the earlier values that are absent make up the rest.
    """
    versions = feed.select("id", "updated_on", "received_at", *columns).distinct()
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    counts = (
        versions.select(month_start("received_at").alias("received_month"), F.inline(values))
        .groupBy("received_month", "column", "value").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_month", _month_number("received_month"))
    )
    by_value = Window.partitionBy("column", "value").orderBy("_month")
    seen = counts.select(
        "*", F.coalesce(F.sum("n").over(by_value.rangeBetween(-months, -1)), F.lit(0)).alias("before"),
        (F.min("_month").over(by_value) == F.col("_month")).alias("new"),
    )
    totals = counts.groupBy("column", "_month").agg(F.sum("n").alias("versions"))
    earlier = Window.partitionBy("column").orderBy("_month").rangeBetween(-months, -1)
    totals = totals.select("*", F.sum("versions").over(earlier).alias("versions_before"))
    share, share_before = F.col("n") / F.col("versions"), F.col("before") / F.col("versions_before")
    drift = (F.sum(F.abs(share - share_before)) + 1 - F.sum(share_before)) / 2
    return seen.join(totals, ["column", "_month"]).groupBy("received_month", "column").agg(
        F.first("versions").alias("versions"),
        F.count_if("new").alias("new_values"),
        F.when(F.first("versions_before").isNotNull(), F.greatest(drift, F.lit(0.0))).alias("drift"),
    )


def monthly_count_nowcast(feed: DataFrame) -> DataFrame:
    """Incidents reported so far per month of the event, and how many to expect
    once all late reports are in.

    Earlier months show how much a month grows from one month after the event
    to the next; what is still open for a month is the product of that growth
    over the delays it has not reached yet.
    """
    arrival = F.struct("received_at", parse_feed_time("updated_on"))
    first = feed.groupBy("id").agg(F.min_by(F.struct("date", "received_at"), arrival).alias("_first"))
    event, received = month_start(parse_feed_time("_first.date")), month_start("_first.received_at")
    delay = F.greatest(_month_number(received) - _month_number(event), F.lit(0))
    reports = first.groupBy(event.alias("event_month"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))

    today = feed.agg(_month_number(F.max("received_at"))).scalar()
    months = reports.groupBy("event_month").agg(F.sum("n").alias("reported")).withColumn(
        "age", F.greatest(today - _month_number("event_month"), F.lit(0)))
    reached = months.select("event_month", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
    by_month = Window.partitionBy("event_month").orderBy("delay")
    filled = reached.join(reports, ["event_month", "delay"], "left").select(
        "event_month", "delay", F.sum(F.coalesce("n", F.lit(0))).over(by_month).alias("known"))
    later = F.lead("known").over(by_month)
    growth = filled.select("delay", "known", later.alias("later")).filter(F.col("later").isNotNull()).groupBy("delay").agg(
        F.coalesce(F.sum("later") / F.nullif(F.sum("known"), F.lit(0)), F.lit(1.0)).alias("growth"))
    # One row for each month of delay, so a single window is small at any input size.
    open_from = growth.select(F.col("delay").alias("age"), F.product("growth").over(Window.orderBy(F.desc("delay"))).alias("open"))
    return months.join(open_from, "age", "left").select(
        "event_month", "reported", (F.col("reported") * F.coalesce("open", F.lit(1.0))).alias("expected"))
