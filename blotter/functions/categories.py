"""Offence category lists and the severity classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 36 accepted primary types, in their established list order.
ACCEPTED_PRIMARY_TYPES = (
    "BATTERY", "THEFT", "NARCOTICS", "ASSAULT", "BURGLARY",
    "ROBBERY", "DECEPTIVE PRACTICE", "OTHER OFFENSE",
    "CRIMINAL DAMAGE", "WEAPONS VIOLATION", "CRIMINAL TRESPASS",
    "MOTOR VEHICLE THEFT", "SEX OFFENSE", "INTERFERENCE WITH PUBLIC OFFICER",
    "OFFENSE INVOLVING CHILDREN", "PUBLIC PEACE VIOLATION", "PROSTITUTION",
    "GAMBLING", "CRIM SEXUAL ASSAULT", "LIQUOR LAW VIOLATION",
    "CRIMINAL SEXUAL ASSAULT", "ARSON", "STALKING", "KIDNAPPING",
    "INTIMIDATION", "CONCEALED CARRY LICENSE VIOLATION", "NON - CRIMINAL",
    "HUMAN TRAFFICKING", "OBSCENITY", "PUBLIC INDECENCY", "OTHER NARCOTIC VIOLATION",
    "NON-CRIMINAL", "HOMICIDE", "NON-CRIMINAL (SUBJECT SPECIFIED)",
    "RITUALISM", "DOMESTIC VIOLENCE",
)

# Primary types classed as violent crime.
VIOLENT_TYPES = ("HOMICIDE", "ASSAULT", "BATTERY", "ROBBERY", "ARSON", "CRIMINAL SEXUAL ASSAULT")

# Primary types classed as property crime.
PROPERTY_TYPES = ("THEFT", "BURGLARY", "MOTOR VEHICLE THEFT", "CRIMINAL DAMAGE", "CRIMINAL TRESPASS")


def severity(
    c: Column | str,
    violent: tuple[str, ...] = VIOLENT_TYPES,
    property_: tuple[str, ...] = PROPERTY_TYPES,
) -> Column:
    """'violent', 'property' or 'other' by exact, case-sensitive match; null is
    'other'."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isin(*violent), F.lit("violent"))
        .when(c.isin(*property_), F.lit("property"))
        .otherwise(F.lit("other"))
    )
