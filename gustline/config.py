"""Run configuration: settings, their defaults and TOML overrides."""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import datetime
from pathlib import Path
from typing import Any

STANDARD_AIR_DENSITY = 1.225
HORIZONS = (24, 48, 72)
MODEL_FAMILIES = ("linear", "forest", "boosted")

# Plausible (min, max) for each measurement, in the unit given by its name suffix.
PLAUSIBLE_RANGES = {
    "wind_direction_deg": (0, 360),
    "wind_speed_ms": (0.0, 90.0),
    "temperature_c": (-93.2, 61.8),
    "dew_point_c": (-98.2, 36.8),
    "visibility_m": (0, math.inf),
    "ceiling_height_m": (0, math.inf),
    "sea_level_pressure_hpa": (860.0, 1090.0),
}


@dataclass(frozen=True)
class Years:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"years run backwards: {self.first} to {self.last}")

    def each(self) -> range:
        return range(self.first, self.last + 1)


STUDY_YEARS = Years(1995, 2025)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive bounds in degrees. The default covers the contiguous United States."""

    south: float = 24.5
    north: float = 49.5
    west: float = -125.0
    east: float = -66.0


@dataclass(frozen=True)
class StationScope:
    """Geographic filter for the stations included in the station master."""

    country: str = "US"
    # Alaska, Hawaii and the five inhabited territories.
    excluded_states: tuple[str, ...] = ("AK", "HI", "PR", "GU", "VI", "AS", "MP")
    box: BoundingBox = BoundingBox()


@dataclass(frozen=True)
class DevelopmentScope:
    """A small development subset covering four contrasting wind climates."""

    states: tuple[str, ...] = ("CA", "TX", "MN", "FL")
    years: Years = Years(2018, 2020)
    station_count: int = 150


@dataclass(frozen=True)
class QualityPolicy:
    """Validation rules for cleaning measurements. Flags 1 and 5 mean "passed all checks"."""

    accepted_flags: tuple[str, ...] = ("1", "5")
    ranges: dict[str, tuple[float, float]] = field(
        default_factory=PLAUSIBLE_RANGES.copy
    )


@dataclass(frozen=True)
class QualityGate:
    """Input data quality thresholds. A violation stops the run before it overwrites any layer.

    The ratios are master stations to metadata rows, quarantined to total archive files or lines,
    and reports with usable wind data to all reports.
    """

    min_station_share: float = 0.0001
    max_quarantined_share: float = 0.5
    min_usable_wind_share: float = 0.25


# For runs that write to a new output root, where there is no existing data to protect.
PERMISSIVE_THRESHOLDS = QualityGate(0.0, 1.0, 0.0)


@dataclass(frozen=True)
class Turbine:
    """A generic turbine, with a power-law profile to extrapolate wind speed to hub height."""

    hub_height_m: float = 80.0
    sensor_height_m: float = 10.0
    shear_exponent: float = 1 / 7
    cut_in_ms: float = 3.0
    rated_ms: float = 12.0
    cut_out_ms: float = 25.0


@dataclass(frozen=True)
class TreeSettings:
    """Tree ensemble hyperparameters. ``learning_rate`` applies only to boosting."""

    tree_count: int
    max_depth: int
    feature_share: float
    min_leaf_examples: int = 50
    learning_rate: float = 0.25
    seed: int = 7


@dataclass(frozen=True)
class ForecastSettings:
    """Model training settings. Naive datetimes are treated as UTC.

    ``cutoff`` defines the train/test split. Tree depths are compared on training examples from
    ``tuning_cutoff`` onward, and model families on the latest ``validation_share`` of the
    training examples.
    """

    cutoff: datetime = datetime(2020, 1, 1)
    tuning_cutoff: datetime = datetime(2019, 7, 1)
    validation_share: float = 0.25
    forest: TreeSettings = TreeSettings(tree_count=20, max_depth=6, feature_share=0.4)
    boosted: TreeSettings = TreeSettings(tree_count=10, max_depth=3, feature_share=1.0)

    def trees(self, family: str) -> TreeSettings:
        return {"forest": self.forest, "boosted": self.boosted}[family]


@dataclass(frozen=True)
class RunConfig:
    """Input paths, output path and processing settings for a run.

    Reports come from ``archive_root`` (CSV files) or from ``observations`` (a Parquet table).
    ``station_history`` is CSV unless its name ends in ``.parquet``. ``development_only``
    restricts the run to the stations and years in ``development``.
    """

    output_root: str
    station_history: str | None = None
    archive_root: str | None = None
    observations: str | None = None
    years: Years = STUDY_YEARS
    stations: StationScope = StationScope()
    quality: QualityPolicy = field(default_factory=QualityPolicy)
    gate: QualityGate = QualityGate()
    air_density: float = STANDARD_AIR_DENSITY
    development_only: bool = False
    development: DevelopmentScope = DevelopmentScope()
    forecast: ForecastSettings = ForecastSettings()

    def __post_init__(self) -> None:
        if self.archive_root and self.observations:
            raise ValueError("set either archive_root or observations, not both")

    @property
    def kept_years(self) -> Years:
        return self.development.years if self.development_only else self.years


def load_config(*paths: str | Path) -> RunConfig:
    """Load a ``RunConfig`` from TOML files. Later files override earlier ones key by key,
    so a team can share a base file and each member can set their own paths in a second one.
    """
    config = RunConfig(output_root="")
    for path in paths:
        config = _apply_overrides(
            config, tomllib.loads(Path(path).read_text(encoding="utf-8")), ""
        )
    if not config.output_root:
        raise ValueError("the configuration does not set output_root")
    return config


def _apply_overrides(current: Any, overrides: Any, key_prefix: str) -> Any:
    if is_dataclass(current):
        values = {item.name: getattr(current, item.name) for item in fields(current)}
        return replace(current, **_apply_overrides(values, overrides, key_prefix))
    overrides = tuple(overrides) if isinstance(overrides, list) else overrides
    if any(
        isinstance(current, container) != isinstance(overrides, container)
        for container in (dict, tuple)
    ):
        raise ValueError(f"setting {key_prefix.rstrip('.')} has the wrong shape")
    if not isinstance(current, dict):
        return overrides
    if unknown_keys := [key_prefix + name for name in overrides if name not in current]:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    return current | {
        name: _apply_overrides(current[name], value, f"{key_prefix}{name}.")
        for name, value in overrides.items()
    }
