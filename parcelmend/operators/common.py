"""Small helpers shared by the operators."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmend.settings import RunSettings, parse_instant


def instant(value: datetime | str) -> Column:
    """A TIMESTAMP literal for an exact instant, independent of the session time zone."""
    return F.lit(parse_instant(value).isoformat()).cast("timestamp")


def lookback_cutoff(settings: RunSettings) -> Column | None:
    """as_of minus the look-back window, time of day kept; None when there is no window."""
    if settings.lookback_days is None:
        return None
    return instant(settings.as_of - timedelta(days=settings.lookback_days))


def code_ids(reference_code: DataFrame, code_set: str, alias: str = "code_id") -> DataFrame:
    """Distinct code ids of one code set."""
    return (reference_code.filter(F.col("code_set") == F.lit(code_set))
            .select(F.col("code_id").alias(alias)).distinct())


def typed_empty(df: DataFrame) -> DataFrame:
    """An empty frame with df's schema (no rows are computed)."""
    return df.limit(0)
