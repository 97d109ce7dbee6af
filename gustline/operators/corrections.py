"""Deduplicate resent and corrected reports, keeping the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.functions.sql import to_aliased_columns
from gustline.schemas import DECODED_WEATHER, Schema

# Ties on received_at are broken by the highest values of these columns, compared in order.
TIE_BREAKERS = (
    "wind_speed_ms",
    "wind_direction_deg",
    "temperature_c",
    "dew_point_c",
    "sea_level_pressure_hpa",
    "visibility_m",
    "ceiling_height_m",
)

CURRENT_REPORTS: Schema = {
    "station_id": "string",
    "observed_at": "timestamp",
    "report_type": "string",
    "state": "string",
    **{name: DECODED_WEATHER[name] for name in TIE_BREAKERS},
    "first_received_at": "timestamp",
    "received_at": "timestamp",
    "year": "int",
}


def to_report_versions(silver: DataFrame) -> DataFrame:
    """Convert silver rows with ``received_at`` to versions in the ``CURRENT_REPORTS`` schema."""
    return silver.selectExpr("*", "received_at AS first_received_at").selectExpr(
        *CURRENT_REPORTS
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest received version per station, observation time and report type.

    Measurements are never mixed across versions. The aggregation uses only max and min, so
    merging batches is idempotent and order-independent.
    """
    latest_sql = f"max(struct(received_at, {', '.join(TIE_BREAKERS)}, state))"
    # Spark uses a sort-based aggregate here, which is fastest with a high-cardinality first key.
    group_keys = ["observed_at", "station_id", "report_type", "year"]
    return (
        versions.groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                latest=latest_sql, first_received_at="min(first_received_at)"
            )
        )
        .selectExpr(*group_keys, "latest.*", "first_received_at")
    )
