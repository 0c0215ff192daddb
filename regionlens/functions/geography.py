"""Geography resolution and TV region labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_COUNTRY = "United Kingdom"
NOT_SET = "(not set)"
# Fallback labels: a UK place missing from the lookup, and anywhere abroad.
UK_OTHER = "UK - Other"
NON_UK = "Non-UK"


def resolve_geo(column: str, sentinel: str = NOT_SET) -> Column:
    """Aggregate: greatest value other than the sentinel (binary order), else the sentinel."""
    value = F.col(column)
    return F.coalesce(F.max(F.when(value != F.lit(sentinel), value)), F.lit(sentinel))


def tv_region_label(country: Column, mapped: Column, home: str = HOME_COUNTRY) -> Column:
    """``Non-UK`` abroad, else the mapped TV region, else ``UK - Other``."""
    return F.when(country != F.lit(home), F.lit(NON_UK)).otherwise(F.coalesce(mapped, F.lit(UK_OTHER)))


def is_uk(tv_region: Column | str) -> Column:
    """True for every UK TV region, ``UK - Other`` included."""
    tv_region = F.col(tv_region) if isinstance(tv_region, str) else tv_region
    return tv_region != F.lit(NON_UK)
