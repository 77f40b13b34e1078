"""Duration, age and date-part expressions, independent of the session time zone and locale."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last date on which deaths are recorded; living patients' ages are computed as of this date.
AGE_CUTOFF = datetime.date(2009, 12, 1)

_MICROSECONDS_PER_DAY = 86_400_000_000


def claim_days() -> Column:
    """Return the days from claim start to claim end; 0 for a same-day claim."""
    return F.datediff("claimenddt", "claimstartdt")


def stay_days() -> Column:
    """Return the days from admission to discharge; 0 for outpatient claims or missing dates."""
    length_of_stay = F.when(
        F.col("inpatient") == 1, F.datediff("dischargedt", "admissiondt")
    )
    return F.coalesce(length_of_stay, F.lit(0))


def age_at_claim() -> Column:
    """Return the age in completed years at claim start.

    A 29 February birthday falls on the 28th in non-leap years.
    """
    years = F.year("claimstartdt") - F.year("dob")
    is_before_birthday = F.add_months("dob", years * 12) > F.col("claimstartdt")
    return years - is_before_birthday.cast("int")


def age_at_cutoff(cutoff: datetime.date = AGE_CUTOFF) -> Column:
    """Return the age at death, or at ``cutoff`` if alive, rounded to the nearest 365-day year."""
    days = F.datediff(F.coalesce("dod", F.lit(cutoff)), "dob")
    return F.floor(days / 365 + 0.5).cast("int")


def month_name(date: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date, "MMMM")


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.date_format(date, "EEEE")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))
