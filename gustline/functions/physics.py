"""Wind energy, atmospheric and geospatial formulas."""

from __future__ import annotations

from gustline.config import STANDARD_AIR_DENSITY, Turbine
from gustline.functions.sql import array_of, literal

EARTH_RADIUS_KM = 6371.0
GRAVITY = 9.80665
DRY_AIR_GAS_CONSTANT = 287.05
ZERO_CELSIUS_IN_KELVIN = 273.15
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def power_density(speed_ms: str, air_density: float = STANDARD_AIR_DENSITY) -> str:
    """Compute wind power density in watts per square metre of swept area."""
    return f"({literal(0.5 * air_density)} * {speed_ms} * {speed_ms} * {speed_ms})"


def station_air_density(
    temperature_c: str, sea_level_pressure_hpa: str, elevation_m: str
) -> str:
    """Compute dry-air density in kg/m^3 at station elevation, assuming an isothermal atmosphere."""
    temperature_k = f"({temperature_c} + {literal(ZERO_CELSIUS_IN_KELVIN)})"
    gas_term = f"({literal(DRY_AIR_GAS_CONSTANT)} * {temperature_k})"
    pressure_ratio = f"exp({literal(-GRAVITY)} * {elevation_m} / {gas_term})"
    return f"(100 * {sea_level_pressure_hpa} * {pressure_ratio} / {gas_term})"


def hub_speed(speed_ms: str, turbine: Turbine) -> str:
    shear_factor = (
        turbine.hub_height_m / turbine.sensor_height_m
    ) ** turbine.shear_exponent
    return f"({speed_ms} * {literal(shear_factor)})"


def turbine_output(hub_speed_ms: str, turbine: Turbine) -> str:
    """Compute the fraction of rated power: cubic from cut-in to rated speed, flat to cut-out."""
    cut_in_cubed = turbine.cut_in_ms**3
    rated_cubed = turbine.rated_ms**3
    return f"""CASE
        WHEN {hub_speed_ms} < {literal(turbine.cut_in_ms)} THEN 0D
        WHEN {hub_speed_ms} < {literal(turbine.rated_ms)}
            THEN (pow({hub_speed_ms}, 3) - {literal(cut_in_cubed)}) / {literal(rated_cubed - cut_in_cubed)}
        WHEN {hub_speed_ms} <= {literal(turbine.cut_out_ms)} THEN 1D
        ELSE 0D
    END"""


def bearing(east: str, north: str) -> str:
    """Compute a vector's bearing in [0, 360) to three decimals, or null for a near-zero vector."""
    degrees = f"round(pmod(degrees(atan2({east}, {north})), 360), 3) % 360"
    return f"IF(hypot({east}, {north}) >= 1e-9, {degrees}, NULL)"


def compass_sector(direction_deg: str) -> str:
    sector_count = len(COMPASS_SECTORS)
    sector_index = f"floor({direction_deg} * {sector_count} / 360 + 0.5D)"
    return f"{array_of(COMPASS_SECTORS)}[int(pmod({sector_index}, {sector_count}))]"


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    haversine = f"""pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
        * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"""
    return f"({literal(2 * EARTH_RADIUS_KM)} * asin(sqrt(least(1D, greatest(0D, {haversine})))))"
