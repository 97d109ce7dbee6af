"""Bronze to silver: clean reports from master stations in the study years, without imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import STUDY_YEARS, QualityPolicy, Years
from gustline.functions.measurements import MEASUREMENTS
from gustline.functions.sql import assign, is_in
from gustline.operators import decoding
from gustline.operators.barrier import computed_once
from gustline.operators.joins import fits_broadcast, join_lookup, prefiltered
from gustline.session import materialize

STATION_DETAIL_COLUMNS = (
    "station_name",
    "state",
    "latitude",
    "longitude",
    "elevation_m",
)


def apply_quality_flags(
    reports: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Null out measurements whose quality flag is not accepted. Flags are kept for auditing.

    Wind direction and speed are checked independently, so a calm report keeps its speed of 0 even
    though it has no direction.
    """
    masked_exprs = {
        m.name: f"IF({m.is_accepted(policy)}, {m.name}, NULL)" for m in MEASUREMENTS
    }
    return assign(reports, **masked_exprs)


def apply_ranges(
    reports: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Null out measurements outside their plausible range."""
    masked_exprs = {
        m.name: f"IF({m.is_plausible(policy)}, {m.name}, NULL)" for m in MEASUREMENTS
    }
    return assign(reports, **masked_exprs)


def clean_reports(
    bronze: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    return apply_ranges(apply_quality_flags(bronze, policy), policy)


def usable_wind(reports: DataFrame) -> DataFrame:
    """Return the cleaned reports with a non-null wind speed."""
    return computed_once(reports, "wind_speed_ms").filter("wind_speed_ms IS NOT NULL")


def join_station_master(
    df: DataFrame,
    master: DataFrame,
    time: str = "observed_at",
    among: DataFrame | None = None,
) -> DataFrame:
    """Inner join ``df`` to the station master, taking station name and location from the master.

    Most listed stations have no reports, so a master too large to broadcast is first eagerly
    filtered to the stations in ``df``. Pass ``among`` if it contains all those stations and is
    cheaper to scan. If only the station IDs then fit in a broadcast, they are used to drop
    unmatched rows before the shuffle.
    """
    details = master.selectExpr("station_id", *STATION_DETAIL_COLUMNS)
    if not fits_broadcast(details):
        if not df.isStreaming:
            reporting_ids = (among or df).select("station_id").distinct()
            details = materialize(
                details.join(reporting_ids, "station_id", "left_semi"), "zstd"
            )
        df = prefiltered(df, details.select("station_id"))
    # Salt by date: rows from the same day are similar and compress much better when colocated.
    date_sql = f"to_date({time})"
    return join_lookup(
        df.drop(*STATION_DETAIL_COLUMNS), details, "station_id", spread_by=date_sql
    )


def silver(
    bronze: DataFrame,
    master: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    years: Years = STUDY_YEARS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the silver table of cleaned reports from master stations within ``years``.

    Duplicates and rows with a null wind speed are retained.
    """
    in_scope = bronze.filter(is_in("year", years.each()))
    return join_station_master(clean_reports(in_scope, policy), master).selectExpr(
        *keep, *schemas.SILVER
    )


def build_silver_from_raw(
    raw: DataFrame,
    master: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    years: Years = STUDY_YEARS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build silver in one pass over raw reports, for jobs that do not need to persist bronze."""
    bronze = decoding.bronze(decoding.filter_raw_by_years(raw, years), keep)
    return silver(computed_once(bronze, "year"), master, policy, years, keep)
