"""Data quality checks that a run's input must pass before the stored layers are overwritten.

Each check produces one row with ``hit_count``, ``total_count``, their ratio (``share``), the
threshold (``bound``) and whether it ``passed``. A check with a total count of zero passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import QualityGate, QualityPolicy
from gustline.functions.sql import literal, to_aliased_columns, explode_rows
from gustline.operators import cleaning, decoding


class GateError(ValueError):
    """Raised when a run's input fails a quality check."""


def check_stations(
    history: DataFrame, master: DataFrame, thresholds: QualityGate
) -> DataFrame:
    """Check the ratio of master stations to station history rows."""
    combined = history.selectExpr("false AS kept").union(
        master.selectExpr("true AS kept")
    )
    counts = combined.agg(
        *to_aliased_columns(stations="count_if(kept)", listings="count_if(NOT kept)")
    )
    return _evaluate_checks(
        counts,
        master_stations=("stations", "listings", ">=", thresholds.min_station_share),
    )


def check_archive(classified_lines: DataFrame, thresholds: QualityGate) -> DataFrame:
    """Check the share of quarantined files, and of quarantined lines in the remaining files."""
    by_file = classified_lines.groupBy("file_path").agg(
        *to_aliased_columns(
            refused="count_if(reason IN ('empty', 'bad_header'))",
            rejects="count(reason)",
            entries="count(*)",
        )
    )
    counts = by_file.agg(
        *to_aliased_columns(
            files="count(*)",
            bad_files="sum(refused)",
            lines="sum(entries - refused)",
            bad_lines="sum(rejects - refused)",
        )
    )
    return _evaluate_checks(
        counts,
        quarantined_files=(
            "bad_files",
            "files",
            "<=",
            thresholds.max_quarantined_share,
        ),
        quarantined_lines=(
            "bad_lines",
            "lines",
            "<=",
            thresholds.max_quarantined_share,
        ),
    )


def check_wind_reports(
    raw: DataFrame, policy: QualityPolicy, thresholds: QualityGate
) -> DataFrame:
    """Check the share of raw reports with a valid timestamp and wind speed after cleaning."""
    usable_count_sql = "count_if(observed_at IS NOT NULL AND wind_speed_ms IS NOT NULL)"
    cleaned = cleaning.clean_reports(decoding.bronze(raw), policy)
    counts = cleaned.agg(
        *to_aliased_columns(usable=usable_count_sql, reports="count(*)")
    )
    return _evaluate_checks(
        counts,
        usable_wind=("usable", "reports", ">=", thresholds.min_usable_wind_share),
    )


def enforce_checks(checks: DataFrame) -> dict[str, float | None]:
    """Return each check's share by name, or raise ``GateError`` listing all failures."""
    results = checks.collect()
    if failed := [row for row in results if not row.passed]:
        messages = (
            f"{r.check_name} {r.hit_count} of {r.total_count}, bound {r.bound}"
            for r in failed
        )
        raise GateError(f"the input failed its quality checks: {'; '.join(messages)}")
    return {row.check_name: row.share for row in results}


def _evaluate_checks(
    counts: DataFrame, **checks: tuple[str, str, str, float]
) -> DataFrame:
    return counts.selectExpr(
        explode_rows(
            {
                "check_name": literal(name),
                "hit_count": f"coalesce({hits}, 0)",
                "total_count": f"coalesce({total}, 0)",
                "share": f"try_divide({hits}, {total})",
                "bound": literal(float(threshold)),
                "passed": f"coalesce(try_divide({hits}, {total}) {op} {literal(threshold)}, true)",
            }
            for name, (hits, total, op, threshold) in checks.items()
        )
    )
