"""Batch reports over the stored tables, one function per report.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import arrivals, cleaning, features, quality, summaries
from blotter.sources import feed, tables
from blotter.sources.feed import current_incidents, loaded_rows, with_event_time


def _current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return current_incidents(tables.incidents(spark, root), columns)


def _current_timed(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Current incidents with the event time, parsed first since text makes their aggregate sort."""
    return current_incidents(with_event_time(tables.incidents(spark, root)), [*columns, "event_time"])


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the whole feed (the 20-column fact table before
    severity)."""
    return cleaning.clean_feed(feed.loaded_raw(tables.incidents(spark, root)), loaded_rows)


# -- cleaning -----------------------------------------------------------------


def incident_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with nulls, repeats and out-of-box rows removed."""
    return fact_rows(spark, root)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counters of what the cleaning chain removes."""
    return cleaning.cleaning_audit(loaded_rows(tables.incidents(spark, root)))


def drop_rows_missing_critical_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with every critical field present."""
    return cleaning.drop_rows_missing(tables.incidents(spark, root))


def first_row_per_case_number(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per exact case number: lowest id, then earliest version."""
    df = tables.incidents(spark, root)
    return cleaning.first_per_key(df, "case_number", [F.col("id").asc(), feed.version_time(df).asc()])


# -- summaries over the fact table -----------------------------------------------


def arrest_rate_by_year_type(spark: SparkSession, root: str) -> DataFrame:
    return summaries.arrest_rate_by_year_type(fact_rows(spark, root))


def incidents_by_month_district(spark: SparkSession, root: str) -> DataFrame:
    return summaries.incidents_by_month_district(fact_rows(spark, root))


def arrest_rate_by_type_ranked(spark: SparkSession, root: str) -> DataFrame:
    return summaries.arrest_rate_by_type_ranked(fact_rows(spark, root))


# -- summaries over current incidents ----------------------------------------------


def arrest_rate_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.arrest_rate_by_district_year(_current_timed(spark, root, ["district", "arrest"]))


def arrest_rate_by_place(spark: SparkSession, root: str) -> DataFrame:
    return summaries.arrest_rate_by_place(_current(spark, root, ["location_description", "arrest"]))


def domestic_share_by_district(spark: SparkSession, root: str) -> DataFrame:
    return summaries.domestic_share_by_district(_current(spark, root, ["district", "domestic", "arrest"]))


def severity_mix_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.severity_mix_by_district_year(_current_timed(spark, root, ["district", "primary_type"]))


def weekend_vs_weekday_by_type(spark: SparkSession, root: str) -> DataFrame:
    return summaries.weekend_vs_weekday_by_type(_current_timed(spark, root, ["primary_type", "arrest"]))


def incidents_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    return summaries.incidents_by_hour_weekday(_current_timed(spark, root, []))


def index_offences_by_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.index_offences_by_year(_current_timed(spark, root, ["iucr"]), tables.iucr_codes(spark, root))


def beat_incident_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.beat_incident_summary(_current(spark, root, ["beat", "arrest"]), tables.police_beats(spark, root))


# -- features ----------------------------------------------------------------------


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    cur = _current_timed(spark, root, [])
    return features.calendar_features(cur.select("id", "event_time"))


def severity_classification(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root, ["primary_type"])
    return features.with_severity(cur).select("id", "severity")


def standardize_text_values(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root, list(features.DESCRIPTIVE_COLUMNS))
    return features.standardize_text(cur.select("id", *features.DESCRIPTIVE_COLUMNS))


def longitude_sign_repair(spark: SparkSession, root: str) -> DataFrame:
    from blotter.functions.geo import is_present

    cur = _current(spark, root, ["latitude", "longitude"])
    located = cur.filter(is_present("latitude") & is_present("longitude"))
    return features.fix_longitude_sign(located)


# -- data quality ------------------------------------------------------------------


def bounding_box_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.bounding_box_violations(tables.incidents(spark, root))


def event_date_range_check(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    df = tables.incidents(spark, root)
    return quality.event_date_range_check(df, feed.parse_feed_time(F.col("date")), as_of or dt.date.today())


def primary_type_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_type_coverage(tables.incidents(spark, root))


def unexpected_primary_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.unexpected_primary_types(tables.incidents(spark, root))


def null_rate_by_column(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_rate_by_column(tables.incidents(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(tables.incidents(spark, root))


def incident_validation_report(
    spark: SparkSession, root: str, as_of: dt.date | None = None, null_threshold: float = quality.DEFAULT_NULL_THRESHOLD
) -> DataFrame:
    """The gate's report over the loaded columns of the raw feed."""
    raw = tables.incidents(spark, root)
    complete = all(c in raw.columns for c in feed.LOADED_COLUMNS)
    rows = loaded_rows(raw) if complete else raw
    return quality.validation_report(
        rows, feed.LOADED_COLUMNS, as_of or dt.date.today(), null_threshold
    )


# -- versions of the feed ------------------------------------------------------------


def incident_state_as_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Incidents as the feed knew them at ``as_of`` (default: now)."""
    from blotter.operators import versions

    return versions.state_as_of(tables.incidents(spark, root), as_of or dt.datetime.now())


def daily_change_set(spark: SparkSession, root: str) -> DataFrame:
    """The change set of every delivery day, written partitioned by day to a
    fresh folder (re-running a day rewrites only its partition) and read
    back."""
    from blotter.operators import versions
    from blotter.plans import sinks, storage

    changes = versions.daily_change_set(tables.incidents(spark, root))
    target = storage.fresh_dir(spark, "change_set")
    sinks.overwrite_partitions(changes, target, ["received_date"])
    return sinks.read_partitioned(spark, target, changes.schema).select(*changes.columns)


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import versions

    return versions.revision_changes(tables.incidents(spark, root))


def arrest_update_lag_by_type(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import versions

    return versions.arrest_update_lag_by_type(tables.incidents(spark, root))


def late_rows_by_received_day(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import versions

    return versions.late_rows_by_received_day(tables.incidents(spark, root))


def reporting_lag_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import versions

    return versions.reporting_lag_stats_by_type(tables.incidents(spark, root))


def approx_reporting_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import sketches, versions

    lags = versions.reporting_lag(tables.incidents(spark, root)).filter(F.col("primary_type").isNotNull())
    return sketches.approx_lag_quantiles(lags)


def approx_distinct_blocks_by_district(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import sketches

    return sketches.approx_distinct_blocks_by_district(_current(spark, root, ["district", "block"]))


def approx_top_blocks(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import sketches

    return sketches.heavy_blocks(_current(spark, root, ["block"]))


# -- rules -------------------------------------------------------------------------


def case_number_format_issues(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    return rules.case_number_format_issues(_current(spark, root, ["case_number"]))


def duplicate_case_numbers(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    return rules.duplicate_case_numbers(tables.incidents(spark, root))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    return rules.exact_duplicate_groups(tables.incidents(spark, root))


def coordinate_consistency(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    cols = ["latitude", "longitude", "location", "x_coordinate", "y_coordinate"]
    return rules.coordinate_consistency(_current(spark, root, cols))


def beat_district_mismatch(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    return rules.beat_district_mismatch(_current(spark, root, ["beat", "district"]), tables.police_beats(spark, root))


def unknown_iucr_codes(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    return rules.unknown_iucr_codes(_current(spark, root, ["iucr"]), tables.iucr_codes(spark, root))


def iucr_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import rules

    return rules.iucr_type_conflicts(_current(spark, root, ["iucr", "primary_type"]), tables.iucr_codes(spark, root))


def repair_primary_type_from_code(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents with repaired code and type written next to the
    original columns in a fresh table; returns the repairs read back."""
    from blotter.operators import rules
    from blotter.plans import storage

    target = storage.fresh_dir(spark, "repaired_incidents")
    storage.publish(rules.with_repairs(_current(spark, root), tables.iucr_codes(spark, root)), target)
    return spark.read.parquet(target).select("id", "iucr_fixed", "type_fixed", "repaired")


def split_quarantine(current: DataFrame, codes: DataFrame, beats: DataFrame, quarantine_path: str,
                     clean_path: str) -> tuple[DataFrame, DataFrame]:
    """Write incidents breaking a data rule, with their reasons, to one table
    and the others to a clean table; the rules are evaluated once, into a
    staging table both outputs are read from."""
    from blotter.operators import rules
    from blotter.plans import storage

    spark = current.sparkSession
    staging = storage.staging_path(quarantine_path)
    rules.quarantine_reasons(current, codes, beats).write.parquet(staging)
    judged = spark.read.parquet(staging)
    storage.publish(judged.filter(F.size("reasons") > 0), quarantine_path)
    storage.publish(judged.filter(F.size("reasons") == 0).drop("reasons"), clean_path)
    storage.remove_own(spark, staging)
    return spark.read.parquet(quarantine_path), spark.read.parquet(clean_path)


def incident_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split current incidents into fresh quarantine and clean tables; returns
    the quarantined ids with their reasons."""
    from blotter.plans import storage

    run = storage.fresh_dir(spark, "quarantine")
    quarantined, _ = split_quarantine(
        _current(spark, root), tables.iucr_codes(spark, root), tables.police_beats(spark, root),
        f"{run}/quarantine", f"{run}/clean",
    )
    return quarantined.select("id", "reasons")


# -- rankings and block statistics ---------------------------------------------------


def top_blocks_per_year(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import ranking

    return ranking.top_blocks_per_year(_current_timed(spark, root, ["block"]))


def top_places_by_type(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import ranking

    return ranking.top_places_by_type(_current(spark, root, ["primary_type", "location_description"]))


def district_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import ranking

    return ranking.district_rank_by_year(_current_timed(spark, root, ["district"]))


def block_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import ranking

    return ranking.block_first_last_seen(_current_timed(spark, root, ["block", "primary_type"]))


def block_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import ranking

    return ranking.block_gap_stats(_current_timed(spark, root, ["block"]))


# -- time series -------------------------------------------------------------------


def daily_counts_dense_calendar(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import timeseries

    return timeseries.dense_daily_counts(_current_timed(spark, root, ["district"]))


def rolling_28_day_counts_by_district(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import timeseries

    return timeseries.rolling_28_day_counts(_current_timed(spark, root, ["district"]))


def daily_count_anomalies_by_district(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import timeseries

    return timeseries.daily_count_anomalies(_current_timed(spark, root, ["district"]))


def monthly_trend_by_type(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import timeseries

    return timeseries.monthly_trend_by_type(_current_timed(spark, root, ["primary_type"]))


def year_over_year_change_by_type(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import timeseries

    return timeseries.year_over_year_change_by_type(_current_timed(spark, root, ["primary_type"]))


def daily_count_forecast_by_district(
    spark: SparkSession,
    root: str,
    train_end: dt.date = dt.date(2026, 8, 31),
    horizon_end: dt.date = dt.date(2026, 11, 30),
) -> DataFrame:
    """Daily counts per district forecast for the days after ``train_end``
    through ``horizon_end``, learning only from days up to ``train_end``."""
    from blotter.operators import timeseries

    cur = _current_timed(spark, root, ["district"])
    return timeseries.recent_level_forecast(cur, train_end, train_end + dt.timedelta(days=1), horizon_end)


# -- spatial -----------------------------------------------------------------------


def grid_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import spatial

    return spatial.grid_cell_counts(_current(spark, root, ["latitude", "longitude", "arrest"]))


def hotspot_regions(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import spatial

    return spatial.hotspot_regions(grid_cell_counts(spark, root))


def far_from_beat_incidents(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import spatial

    cur = _current(spark, root, ["beat", "latitude", "longitude"])
    return spatial.far_from_beat_incidents(cur, tables.police_beats(spark, root))


def nearest_beat_centroid(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import spatial

    cur = _current(spark, root, ["beat", "latitude", "longitude"])
    return spatial.nearest_beat_centroid(cur, tables.police_beats(spark, root))


def near_repeat_pairs(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import spatial

    return spatial.near_repeat_pairs(_current_timed(spark, root, ["primary_type", "latitude", "longitude"]))


def near_repeat_chains(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators import spatial

    return spatial.near_repeat_chains(near_repeat_pairs(spark, root))


# -- model -------------------------------------------------------------------------


def arrest_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    """Arrest probability of every incident from 2025 on, learned from the
    incidents up to 2024."""
    from blotter.operators import model

    cols = ["arrest", *[c for c in model.CATEGORICAL_FEATURES if c not in ("hour", "weekday")]]
    cur = _current_timed(spark, root, cols)
    return model.arrest_probabilities(cur).select("id", "arrest_probability")


# -- further reports -----------------------------------------------------------------


def arrest_rate_by_community_area_year(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, arrests and arrest percentage per community area and year
    over current incidents."""
    return summaries.arrest_rate_by_community_area_year(_current_timed(spark, root, ["community_area", "arrest"]))


def arrest_rate_by_ward_year(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, arrests and arrest percentage per ward and year over current
    incidents."""
    return summaries.arrest_rate_by_ward_year(_current_timed(spark, root, ["ward", "arrest"]))


def beat_area_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per police beat, current incidents whose ward or community area
    disagrees with the beat table."""
    cur = _current(spark, root, ["beat", "ward", "community_area"])
    return summaries.beat_area_agreement(cur, tables.police_beats(spark, root))


def version_changes_by_received_day(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day, revisions of incidents and how many changed the
    arrest flag or the primary type."""
    from blotter.operators import versions

    return versions.version_changes_by_received_day(tables.incidents(spark, root))


def arrest_rate_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each year's arrest rate as known at the end of every month, with its
    change from the month before."""
    return arrivals.arrest_rate_restatements(tables.incidents(spark, root))


def feed_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's category values depart from the year before."""
    return arrivals.feed_drift_by_month(tables.incidents(spark, root))


def monthly_count_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of each month so far, and expected once late reports are in."""
    return arrivals.monthly_count_nowcast(tables.incidents(spark, root))


def incident_beat_reassignment(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents nearer to another beat of the same district."""
    from blotter.operators import spatial

    cur = _current(spark, root, ["beat", "latitude", "longitude"])
    return spatial.beat_reassignments(cur, tables.police_beats(spark, root))


def missing_location_repair(spark: SparkSession, root: str) -> DataFrame:
    """Missing coordinates of current incidents, taken from their block."""
    from blotter.operators import spatial

    return spatial.missing_location_repair(_current(spark, root, ["block", "latitude", "longitude", "x_coordinate", "y_coordinate"]))
