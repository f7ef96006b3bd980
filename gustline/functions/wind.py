"""Alerting, validation and conversion rules for individual wind readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.settings import HIGH_WIND_MPH

MAX_WIND_MPH = 200.0
MAX_GUST_MPH = 300.0
KPH_PER_MPH = 1.609344

# The sixteen points of the compass, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def alert_flag(wind_mph: Column, threshold_mph: float = HIGH_WIND_MPH) -> Column:
    """Compute the stored ``is_alert``: 1 if above the threshold or NaN, else 0 (including null)."""
    return F.when(wind_mph > threshold_mph, 1).otherwise(0)


def is_high_wind(wind_mph: Column, threshold_mph: float = HIGH_WIND_MPH) -> Column:
    """Check whether a wind speed triggers an alert. NaN is flagged in storage but never alerts."""
    return wind_mph.isNotNull() & (wind_mph > threshold_mph) & ~F.isnan(wind_mph)


def is_plausible_wind(wind_mph: Column) -> Column:
    """Check that a wind speed is in range, rejecting NaN and sensor error codes -9999 and 999.9."""
    return wind_mph.between(0.0, MAX_WIND_MPH)


def is_plausible_gust(gust_mph: Column, wind_mph: Column) -> Column:
    """Check that a gust is between the sustained wind speed and ``MAX_GUST_MPH``."""
    return gust_mph.between(wind_mph, MAX_GUST_MPH)


def compass_point(degrees: Column) -> Column:
    """Convert a bearing in degrees to the nearest of the sixteen compass points."""
    num_points = len(COMPASS_POINTS)
    index = F.pmod(F.floor(degrees / (360 / num_points) + 0.5), F.lit(num_points))
    return F.get(F.lit(COMPASS_POINTS), index.cast("int"))
