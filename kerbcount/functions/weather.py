"""Weather condition labels and valid ranges for weather measurements."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbcount.functions.text import PADDING

# Canonical names of the conditions that stations report.
CONDITIONS = (
    "Clear",
    "Clouds",
    "Drizzle",
    "Fog",
    "Haze",
    "Mist",
    "Rain",
    "Smoke",
    "Snow",
    "Squall",
    "Thunderstorm",
)

# Inclusive bounds, in kelvin, millimetres per hour and percent cloud cover.
VALID_RANGES = {
    "temp": (200, 340),
    "rain_1h": (0, 500),
    "snow_1h": (0, 500),
    "clouds_all": (0, 100),
}


def is_valid(measure: str) -> Column:
    """Check whether a weather measure is within its valid range. Null and NaN are invalid."""
    return F.coalesce(F.col(measure).between(*VALID_RANGES[measure]), F.lit(False))


def normalize_condition(label: Column) -> Column:
    """Map a label to its canonical condition, "Missing" or "Other", ignoring padding and case.

    Only ASCII letters are case-folded, so homoglyphs such as the kelvin sign map to "Other".
    """
    trimmed = F.btrim(
        F.coalesce(label, F.lit("")), F.lit(PADDING + "\N{NO-BREAK SPACE}")
    )
    lowercased = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    canonical_names = {"": "Missing"} | {name.lower(): name for name in CONDITIONS}
    lookup_map = F.create_map(
        *[F.lit(text) for pair in canonical_names.items() for text in pair]
    )
    normalized = F.coalesce(F.try_element_at(lookup_map, lowercased), F.lit("Other"))
    return F.when(label.isin(*CONDITIONS), label).otherwise(normalized)
