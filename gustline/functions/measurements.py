"""Layout of the packed weather fields, defined once for decoding, cleaning and audits."""

from __future__ import annotations

from dataclasses import dataclass

from gustline.config import QualityPolicy
from gustline.functions.sql import between, is_in

# Number of comma-separated subfields in each packed field.
SUBFIELD_COUNTS = {"wnd": 5, "cig": 4, "vis": 4, "tmp": 2, "dew": 2, "slp": 2}
WIND_TYPE_INDEX = 2


@dataclass(frozen=True)
class Measurement:
    """An integer at zero-based index ``piece`` of a packed field, followed by its quality flag.

    Each measurement has its own missing-value ``sentinel``: 9999 means missing for wind speed,
    but is a valid visibility in metres and a valid pressure in tenths of a hectopascal.
    """

    name: str
    flag: str
    field: str
    piece: int
    sentinel: int
    divisor: int

    def is_accepted(self, policy: QualityPolicy) -> str:
        return is_in(self.flag, policy.accepted_flags)

    def is_plausible(self, policy: QualityPolicy) -> str:
        return between(self.name, *policy.ranges[self.name])


MEASUREMENTS = (
    Measurement("wind_direction_deg", "wind_direction_qc", "wnd", 0, 999, 1),
    Measurement("wind_speed_ms", "wind_speed_qc", "wnd", 3, 9999, 10),
    Measurement("temperature_c", "temperature_qc", "tmp", 0, 9999, 10),
    Measurement("dew_point_c", "dew_point_qc", "dew", 0, 9999, 10),
    Measurement("visibility_m", "visibility_qc", "vis", 0, 999999, 1),
    Measurement("ceiling_height_m", "ceiling_qc", "cig", 0, 99999, 1),
    Measurement("sea_level_pressure_hpa", "pressure_qc", "slp", 0, 99999, 10),
)
MEASUREMENT_NAMES = tuple(measurement.name for measurement in MEASUREMENTS)


def get_measurements_for_fields(*fields: str) -> list[Measurement]:
    return [measurement for measurement in MEASUREMENTS if measurement.field in fields]
