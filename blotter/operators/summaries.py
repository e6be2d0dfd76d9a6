"""Count and rate summaries.

Each summary is a single grouped aggregate (partial aggregation map-side, one
shuffle on the grouping keys). Rates are exact: see ``functions.rates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.rates import percent_half_up, share
from blotter.functions.text import type_key
from blotter.operators.features import is_weekend


def _arrests():
    return F.count_if(F.col("arrest"))


def arrest_rate_by_year_type(fact: DataFrame) -> DataFrame:
    """Per (year, primary_type): arrest percentage and ``arrest_count``, which
    counts rows of the group: incidents, not arrests, as the summary table
    has always defined it."""
    return fact.groupBy("year", "primary_type").agg(
        percent_half_up(_arrests(), F.count(F.lit(1))).alias("arrest_percentage"),
        F.count("arrest").cast("long").alias("arrest_count"),
    )


def incidents_by_month_district(fact: DataFrame) -> DataFrame:
    """Per (month of year, district), all years pooled: row count as
    ``arrest_count`` (the summary table's established column name)."""
    return fact.groupBy("month", "district").agg(F.count("arrest").cast("long").alias("arrest_count"))


def arrest_rate_by_type_ranked(fact: DataFrame) -> DataFrame:
    """Per primary type, the arrest percentage, ordered by the unrounded rate
    from highest (ties in any order)."""
    grouped = fact.groupBy("primary_type").agg(
        _arrests().alias("_hits"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.orderBy((F.col("_hits") / F.col("_n")).desc_nulls_first(), "primary_type").select(
        "primary_type", percent_half_up(F.col("_hits"), F.col("_n")).alias("arrest_percentage")
    )


def arrest_rate_by_district_year(current: DataFrame) -> DataFrame:
    """Per (district, event year), null district its own group: incidents,
    arrests and exact arrest percentage."""
    g = current.groupBy("district", F.year("event_time").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), _arrests().alias("arrests")
    )
    return g.select(
        "district", "year", F.col("incidents").cast("long"), F.col("arrests").cast("long"),
        percent_half_up(F.col("arrests"), F.col("incidents")).alias("arrest_percentage"),
    )


def arrest_rate_by_place(current: DataFrame) -> DataFrame:
    """Per location description taken exactly (null its own group)."""
    g = current.groupBy("location_description").agg(
        F.count(F.lit(1)).alias("incidents"), _arrests().alias("arrests")
    )
    return g.select(
        "location_description", F.col("incidents").cast("long"), F.col("arrests").cast("long"),
        percent_half_up(F.col("arrests"), F.col("incidents")).alias("arrest_percentage"),
    )


def domestic_share_by_district(current: DataFrame) -> DataFrame:
    """Per non-null district: domestic share and arrest percentages for the
    domestic and the other incidents (null when a part is empty)."""
    dom, arr = F.col("domestic"), F.col("arrest")
    g = current.filter(F.col("district").isNotNull()).groupBy("district").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(dom).alias("domestic"),
        F.count_if(dom & arr).alias("_dom_arrests"),
        F.count_if(~dom & arr).alias("_other_arrests"),
    )
    other = F.col("incidents") - F.col("domestic")
    return g.select(
        "district",
        F.col("incidents").cast("long"),
        F.col("domestic").cast("long"),
        percent_half_up(F.col("domestic"), F.col("incidents")).alias("domestic_pct"),
        percent_half_up(F.col("_dom_arrests"), F.col("domestic")).alias("domestic_arrest_pct"),
        percent_half_up(F.col("_other_arrests"), other).alias("other_arrest_pct"),
    )


def severity_mix_by_district_year(current: DataFrame) -> DataFrame:
    """Per (non-null district, event year): violent, property and other counts
    and the violent share, classifying the stripped upper-case type."""
    from blotter.functions.categories import severity

    sev = severity(type_key(F.col("primary_type")))
    g = current.filter(F.col("district").isNotNull()).groupBy(
        "district", F.year("event_time").alias("year")
    ).agg(
        F.count_if(sev == "violent").alias("violent"),
        F.count_if(sev == "property").alias("property"),
        F.count_if(sev == "other").alias("other"),
    )
    total = F.col("violent") + F.col("property") + F.col("other")
    return g.select(
        "district", "year",
        F.col("violent").cast("long"), F.col("property").cast("long"), F.col("other").cast("long"),
        share(F.col("violent"), total).alias("violent_share"),
    )


def weekend_vs_weekday_by_type(current: DataFrame) -> DataFrame:
    """Per stripped upper-case type: weekend and weekday counts, weekend share
    and the arrest percentage of each part."""
    wk, arr = is_weekend(F.col("event_time")), F.col("arrest")
    g = (
        current.withColumn("primary_type", type_key(F.col("primary_type")))
        .filter(F.col("primary_type").isNotNull())
        .groupBy("primary_type")
        .agg(
            F.count_if(wk).alias("weekend_incidents"),
            F.count_if(~wk).alias("weekday_incidents"),
            F.count_if(wk & arr).alias("_we_arr"),
            F.count_if(~wk & arr).alias("_wd_arr"),
        )
    )
    total = F.col("weekend_incidents") + F.col("weekday_incidents")
    return g.select(
        "primary_type",
        F.col("weekend_incidents").cast("long"),
        F.col("weekday_incidents").cast("long"),
        share(F.col("weekend_incidents"), total).alias("weekend_share"),
        percent_half_up(F.col("_we_arr"), F.col("weekend_incidents")).alias("weekend_arrest_pct"),
        percent_half_up(F.col("_wd_arr"), F.col("weekday_incidents")).alias("weekday_arrest_pct"),
    )


def incidents_by_hour_weekday(current: DataFrame) -> DataFrame:
    """Counts for all 168 weekday-by-hour cells, zeros included. The grid is a
    fixed 168-row table, so it is broadcast against the aggregated counts."""
    spark = current.sparkSession
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    grid = spark.createDataFrame([(d, h) for d in days for h in range(24)], "day string, hour int")
    ts = F.col("event_time")
    counts = current.groupBy(F.date_format(ts, "EEEE").alias("day"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return grid.join(F.broadcast(counts), ["day", "hour"], "left").select(
        "day", "hour", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )


def index_offences_by_year(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Yearly index, non-index and unknown-code counts. The code table is a
    small dimension; the planner broadcasts it while its measured size is
    under the broadcast threshold and shuffles otherwise."""
    c = codes.select("iucr", "index_code")
    j = current.join(c, "iucr", "left")
    ix = F.col("index_code")
    return j.groupBy(F.year("event_time").alias("year")).agg(
        F.count_if(ix == "I").cast("long").alias("index_incidents"),
        F.count_if(ix == "N").cast("long").alias("non_index_incidents"),
        F.count_if(ix.isNull()).cast("long").alias("unknown_code_incidents"),
    )


def beat_incident_summary(current: DataFrame, beats: DataFrame) -> DataFrame:
    """Every police beat with its incidents, arrests and share of its
    district's incidents. Counts are aggregated per beat first, so the join is
    between two beat-sized tables."""
    from pyspark.sql import Window

    per_beat = current.groupBy("beat").agg(
        F.count(F.lit(1)).alias("incidents"), _arrests().alias("arrests")
    )
    j = beats.select("beat", "district").join(per_beat, "beat", "left").select(
        "beat", "district",
        F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        F.coalesce("arrests", F.lit(0)).cast("long").alias("arrests"),
    )
    total = F.sum("incidents").over(Window.partitionBy("district"))
    return j.withColumn("share_of_district", share(F.col("incidents"), total))


def arrest_rate_by_area_year(current: DataFrame, area: str) -> DataFrame:
    """Per (``area`` column, event year), null area its own group: incidents,
    arrests and exact arrest percentage."""
    g = current.groupBy(area, F.year("event_time").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), _arrests().alias("arrests")
    )
    return g.select(
        area, "year", F.col("incidents").cast("long"), F.col("arrests").cast("long"),
        percent_half_up(F.col("arrests"), F.col("incidents")).alias("arrest_percentage"),
    )


def arrest_rate_by_community_area_year(current: DataFrame) -> DataFrame:
    """Per (community area, event year): incidents, arrests, arrest percentage."""
    return arrest_rate_by_area_year(current, "community_area")


def arrest_rate_by_ward_year(current: DataFrame) -> DataFrame:
    """Per (ward, event year): incidents, arrests, arrest percentage."""
    return arrest_rate_by_area_year(current, "ward")


def beat_area_agreement(current: DataFrame, beats: DataFrame) -> DataFrame:
    """Every police beat with its current incidents and how many of them carry
    a ward or community area that is null or differs from the beat table's.
    Counts are aggregated per (beat, ward, area) first, so the join is
    between two small tables."""
    per = current.groupBy("beat", "ward", "community_area").agg(F.count(F.lit(1)).alias("n"))
    b = beats.select("beat", F.col("ward").alias("_ward"), F.col("community_area").alias("_area"))
    j = b.join(per, "beat", "left")
    ward_off = F.col("ward").isNull() | (F.col("ward") != F.col("_ward"))
    area_off = F.col("community_area").isNull() | (F.col("community_area") != F.col("_area"))
    g = j.groupBy("beat").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("incidents"),
        F.coalesce(F.sum(F.when(ward_off, F.col("n"))), F.lit(0)).cast("long").alias("ward_mismatches"),
        F.coalesce(F.sum(F.when(area_off, F.col("n"))), F.lit(0)).cast("long").alias("area_mismatches"),
    )
    return g.withColumn("ward_mismatch_share", share(F.col("ward_mismatches"), F.col("incidents")))
