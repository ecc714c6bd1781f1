"""Severity labels for air quality and temperature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air-quality bands as (inclusive upper bound, label), ascending; above the last bound is Hazardous.
AQI_BANDS: tuple[tuple[int, str], ...] = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
)
AQI_ABOVE_ALL = "Hazardous"
AQI_MISSING = "Unknown"
AQI_LABELS: tuple[str, ...] = tuple(label for _, label in AQI_BANDS) + (AQI_ABOVE_ALL, AQI_MISSING)

# Temperature labels and thresholds in degrees Celsius; both bounds count as Normal.
TEMP_HOT = 35.0
TEMP_COLD = 0.0
TEMP_HOT_LABEL = "Extreme Heat"
TEMP_COLD_LABEL = "Extreme Cold"
TEMP_NORMAL_LABEL = "Normal"


def aqi_severity(aqi: Column | str, bands=AQI_BANDS) -> Column:
    """Band label of an AQI value; NULL is Unknown and negative values are Good."""
    a = F.col(aqi) if isinstance(aqi, str) else aqi
    expr = F.when(a.isNull(), F.lit(AQI_MISSING))
    for upper, label in bands:
        expr = expr.when(a <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(AQI_ABOVE_ALL))


def temp_severity(temp: Column | str, cold: float = TEMP_COLD, hot: float = TEMP_HOT) -> Column:
    """Extreme Heat above ``hot``, Extreme Cold below ``cold``, else (NULL too) Normal."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return (
        F.when(t > F.lit(hot), F.lit(TEMP_HOT_LABEL))
        .when(t < F.lit(cold), F.lit(TEMP_COLD_LABEL))
        .otherwise(F.lit(TEMP_NORMAL_LABEL))
    )
