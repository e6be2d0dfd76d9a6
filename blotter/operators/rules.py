"""Rule checks over current incidents and the reference tables.

The offence-code and beat tables are small dimensions; joins against them are
left to the planner, which broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES
from blotter.functions.geo import in_city_box, is_present
from blotter.functions.text import case_key, strip_space, type_key

# Well-formed case number: two upper-case letters, then six or more digits.
CASE_NUMBER_PATTERN = r"\A[A-Z]{2}[0-9]{6,}\z"

# Location text '(lat, lon)'.
_LOCATION_PATTERN = r"^\(\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)\s*\)$"


def case_number_format_issues(current: DataFrame) -> DataFrame:
    """Incidents whose case number is malformed, with the kind of fault:
    'whitespace' (trimming fixes it), 'lower_case' (trimming and upper-casing
    fix it) or 'other'."""
    c = F.col("case_number")
    stripped = strip_space(c)
    issue = (
        F.when(stripped.rlike(CASE_NUMBER_PATTERN), F.lit("whitespace"))
        .when(F.upper(stripped).rlike(CASE_NUMBER_PATTERN), F.lit("lower_case"))
        .otherwise(F.lit("other"))
    )
    return current.filter(~F.coalesce(c.rlike(CASE_NUMBER_PATTERN), F.lit(False))).select(
        "id", "case_number", issue.alias("issue")
    )


def duplicate_case_numbers(feed: DataFrame) -> DataFrame:
    """Loose case keys held by two or more distinct ids, with the ids sorted.

    Keys whose least and greatest id are the same drop out first, so only the
    shared keys' ids are de-duplicated and listed.
    """
    keyed = feed.select(case_key(F.col("case_number")).alias("case_key"), "id")
    shared = keyed.groupBy("case_key").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    pairs = keyed.join(shared.select(F.col("case_key").alias("_key")), F.col("case_key").eqNullSafe(F.col("_key")), "left_semi").distinct()
    return pairs.groupBy("case_key").agg(F.count(F.lit(1)).cast("long").alias("ids"), F.array_sort(F.collect_list("id")).alias("id_list"))


def exact_duplicate_groups(feed: DataFrame) -> DataFrame:
    """Rows delivered more than once with every column equal (null equals
    null, NaN equals NaN), identified by id and stored updated_on."""
    return (
        feed.groupBy(*feed.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("id", "updated_on", F.col("copies").cast("long"), (F.col("copies") - 1).cast("long").alias("extra"))
    )


def coordinate_consistency(current: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Incidents whose location text, degrees and projected coordinates
    disagree; the first applicable issue is reported."""
    lat, lon, loc = F.col("latitude"), F.col("longitude"), F.col("location")
    both = is_present(lat) & is_present(lon)
    plat = F.regexp_extract(loc, _LOCATION_PATTERN, 1).try_cast("double")
    plon = F.regexp_extract(loc, _LOCATION_PATTERN, 2).try_cast("double")
    differs = (
        plat.isNull() | plon.isNull() | (F.abs(plat - lat) > tolerance) | (F.abs(plon - lon) > tolerance)
    )
    zero = is_present(lat) & (F.col("x_coordinate") == 0) & (F.col("y_coordinate") == 0)
    issue = (
        F.when(both & loc.isNull(), F.lit("location_missing"))
        .when(loc.isNotNull() & ~both, F.lit("coordinates_missing"))
        .when(both & loc.isNotNull() & differs, F.lit("mismatch"))
        .when(F.coalesce(zero, F.lit(False)), F.lit("zero_projection"))
    )
    return current.select("id", "latitude", "longitude", "location", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def beat_district_mismatch(current: DataFrame, beats: DataFrame) -> DataFrame:
    """Incidents on an unknown beat, or with a district that is null or
    differs from their beat's district."""
    b = beats.select("beat", F.col("district").alias("beat_district"))
    j = current.select("id", "beat", "district").join(b, "beat", "left")
    bad = F.col("beat_district").isNull() | F.col("district").isNull() | (F.col("district") != F.col("beat_district"))
    return j.filter(bad).select("id", "beat", "district", "beat_district")


def pad_code(c: Column) -> Column:
    """Offence code left-padded with zeros to four characters; longer codes
    are unchanged."""
    return F.when(F.length(c) < 4, F.lpad(c, 4, "0")).otherwise(c)


def unknown_iucr_codes(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Offence codes of current incidents absent from the code table, with
    counts and whether zero-padding would make them known."""
    known = codes.select("iucr")
    counts = current.join(known, "iucr", "left_anti").groupBy("iucr").agg(F.count(F.lit(1)).alias("incidents"))
    padded = codes.select(F.col("iucr").alias("_padded"), F.lit(True).alias("zero_pad_match"))
    return counts.join(padded, pad_code(F.col("iucr")) == F.col("_padded"), "left").select(
        "iucr", F.col("incidents").cast("long"), F.coalesce("zero_pad_match", F.lit(False)).alias("zero_pad_match")
    )


def iucr_type_conflicts(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Groups of incidents whose loose primary type differs from the category
    the code table gives for their code (null types conflict)."""
    c = codes.select("iucr", "primary_description")
    j = current.select("iucr", type_key(F.col("primary_type")).alias("primary_type")).join(c, "iucr")
    conflict = F.col("primary_type").isNull() | (F.col("primary_type") != F.col("primary_description"))
    return j.filter(conflict).groupBy("iucr", "primary_type", "primary_description").agg(
        F.count(F.lit(1)).cast("long").alias("incidents")
    )


def repair_primary_type_from_code(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Repair codes that lost leading zeros and types that are missing or not
    accepted, from the code table: id and the repaired values."""
    return with_repairs(current, codes).select("id", "iucr_fixed", "type_fixed", "repaired")


def with_repairs(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Every column of ``current`` with ``iucr_fixed``, ``type_fixed`` and
    ``repaired`` alongside the original values."""
    exact = codes.select(F.col("iucr").alias("_exact"), F.col("primary_description").alias("_exact_desc"))
    padded = codes.select(F.col("iucr").alias("_pad"), F.col("primary_description").alias("_pad_desc"))
    j = current.join(exact, F.col("iucr") == F.col("_exact"), "left").join(
        padded, pad_code(F.col("iucr")) == F.col("_pad"), "left"
    )
    iucr_fixed = F.when(F.col("_exact").isNotNull(), F.col("iucr")).when(
        F.col("_pad").isNotNull(), F.col("_pad")
    ).otherwise(F.col("iucr"))
    desc = F.when(F.col("_exact").isNotNull(), F.col("_exact_desc")).when(F.col("_pad").isNotNull(), F.col("_pad_desc"))
    k = type_key(F.col("primary_type"))
    type_fixed = F.when(k.isin(*ACCEPTED_PRIMARY_TYPES), k).otherwise(desc)
    out = j.select(*current.columns, iucr_fixed.alias("iucr_fixed"), type_fixed.alias("type_fixed"))
    repaired = ~F.col("iucr_fixed").eqNullSafe(F.col("iucr")) | ~F.col("type_fixed").eqNullSafe(F.col("primary_type"))
    return out.withColumn("repaired", repaired)


def quarantine_reasons(current: DataFrame, codes: DataFrame, beats: DataFrame) -> DataFrame:
    """Current incidents with the sorted list of data rules each breaks (empty
    when none): missing_coordinates, outside_box, unknown_type, unknown_iucr,
    beat_mismatch, zero_projection."""
    known = codes.select(F.col("iucr").alias("_code"))
    b = beats.select(F.col("beat").alias("_beat"), F.col("district").alias("_beat_district"))
    j = current.join(known, F.col("iucr") == F.col("_code"), "left").join(b, F.col("beat") == F.col("_beat"), "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    located = is_present(lat) & is_present(lon)
    rules = [
        (~located, "missing_coordinates"),
        (located & ~in_city_box(lat, lon), "outside_box"),
        (~F.coalesce(type_key(F.col("primary_type")).isin(*ACCEPTED_PRIMARY_TYPES), F.lit(False)), "unknown_type"),
        (F.col("_code").isNull(), "unknown_iucr"),
        (F.col("_beat").isNull() | F.col("district").isNull()
         | (F.col("district") != F.col("_beat_district")), "beat_mismatch"),
        ((F.col("x_coordinate") == 0) & (F.col("y_coordinate") == 0), "zero_projection"),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for c, n in rules])))
    return j.select(*current.columns, reasons.alias("reasons"))


def incident_quarantine(current: DataFrame, codes: DataFrame, beats: DataFrame) -> DataFrame:
    """Incidents breaking at least one rule, with their reasons."""
    return quarantine_reasons(current, codes, beats).filter(F.size("reasons") > 0).select("id", "reasons")
