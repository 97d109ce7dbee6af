"""Parse raw station metadata and build the station master that scopes all downstream jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import (
    STUDY_YEARS,
    BoundingBox,
    DevelopmentScope,
    StationScope,
    Years,
)
from gustline.functions.sql import (
    all_of,
    assign,
    between,
    literal,
    to_aliased_columns,
    is_in,
)
from gustline.functions.text import (
    strip_or_null,
    strip_whitespace,
    to_compact_date,
    to_decimal,
)
from gustline.operators.barrier import computed_once
from gustline.operators.ranking import top_row_per_group, top_n_per_group, top_n_rows


def station_keys(history: DataFrame) -> DataFrame:
    """Add ``station_id`` by concatenating ``usaf`` and ``wban``; null if either is missing."""
    station_id = f"concat({strip_or_null('usaf')}, {strip_or_null('wban')})"
    return assign(history, station_id=station_id)


def station_text(history: DataFrame) -> DataFrame:
    """Trim name, country and state, preserving case. A missing state becomes ``''``."""
    return assign(
        history,
        station_name=strip_or_null("station_name"),
        country_code=strip_or_null("ctry"),
        state=f"coalesce({strip_or_null('state')}, '')",
    )


def station_coordinates(history: DataFrame) -> DataFrame:
    """Add numeric latitude, longitude and elevation. Unparseable values become null."""
    return assign(
        _strip_columns(history, "lat", "lon", "elev_m"),
        latitude=to_decimal("lat"),
        longitude=to_decimal("lon"),
        elevation_m=to_decimal("elev_m"),
    )


def station_period(history: DataFrame) -> DataFrame:
    """Add the begin and end dates and their years. Invalid dates become null."""
    with_dates = assign(
        _strip_columns(history, "begin_ymd", "end_ymd"),
        begin_date=to_compact_date("begin_ymd"),
        end_date=to_compact_date("end_ymd"),
    )
    return assign(with_dates, begin_year="year(begin_date)", end_year="year(end_date)")


def _strip_columns(history: DataFrame, *columns: str) -> DataFrame:
    return assign(history, **{name: strip_whitespace(name) for name in columns})


def parse_station_records(history: DataFrame) -> DataFrame:
    """Parse every metadata row into typed columns. A station has one record per listed period."""
    schemas.require_columns(
        history, schemas.HISTORY_HEADER.values(), "the station metadata"
    )
    return (
        history.transform(station_keys)
        .transform(station_text)
        .transform(station_coordinates)
        .transform(station_period)
        .selectExpr(*schemas.STATIONS)
    )


def drop_missing_coordinates(records: DataFrame) -> DataFrame:
    has_id_and_coords = (
        "station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    flagged = computed_once(
        records.selectExpr("*", f"{has_id_and_coords} AS located"), "located"
    )
    return flagged.filter("located").drop("located")


def get_latest_station_records(records: DataFrame) -> DataFrame:
    """Deduplicate by station id, preferring the latest end year, then the earliest begin year.

    The other columns break remaining ties, so the result is independent of input order.
    """
    period_order = ["end_year DESC NULLS LAST", "begin_year NULLS LAST"]
    used_columns = {"station_id", "begin_year", "end_year"}
    tiebreakers = [
        f"{name} NULLS LAST" for name in schemas.STATIONS if name not in used_columns
    ]
    return top_row_per_group(records, ["station_id"], period_order + tiebreakers)


def load_stations(history: DataFrame) -> DataFrame:
    """Return one parsed record per station with coordinates, worldwide."""
    return get_latest_station_records(
        drop_missing_coordinates(parse_station_records(history))
    )


def scope_rules(scope: StationScope = StationScope()) -> dict[str, str]:
    """Return the ordered SQL predicates a master station must satisfy, keyed by violation name."""
    box = scope.box
    return {
        "not_us": f"country_code = {literal(scope.country)}",
        "zero_coordinate": "latitude != 0 AND longitude != 0",
        "excluded_state": f"state IS NULL OR NOT {is_in('state', scope.excluded_states)}",
        "outside_box": all_of(
            [
                between("latitude", box.south, box.north),
                between("longitude", box.west, box.east),
            ]
        ),
        "unknown_state": f"{strip_whitespace('state')} != ''",
        "unknown_period": "begin_year IS NOT NULL AND end_year IS NOT NULL",
    }


def filter_by_country(
    stations: DataFrame, country_code: str = StationScope.country
) -> DataFrame:
    """Keep stations that match ``country_code`` exactly."""
    return stations.filter(scope_rules(StationScope(country=country_code))["not_us"])


def filter_valid_coordinates(stations: DataFrame) -> DataFrame:
    """Drop stations where either coordinate is null or the sentinel value 0."""
    return stations.filter(scope_rules()["zero_coordinate"])


def exclude_states(
    stations: DataFrame, states: Iterable[str] = StationScope.excluded_states
) -> DataFrame:
    """Drop stations in any of ``states``. Stations without a state are kept."""
    scope = StationScope(excluded_states=tuple(states))
    return stations.filter(scope_rules(scope)["excluded_state"])


def filter_by_bounding_box(
    stations: DataFrame, box: BoundingBox = BoundingBox()
) -> DataFrame:
    return stations.filter(scope_rules(StationScope(box=box))["outside_box"])


def filter_known_state(stations: DataFrame) -> DataFrame:
    return stations.filter(scope_rules()["unknown_state"])


def filter_known_period(stations: DataFrame) -> DataFrame:
    """Keep stations with both a begin and an end year, whether or not they are still active."""
    return stations.filter(scope_rules()["unknown_period"])


def build_station_master(
    stations: DataFrame, scope: StationScope = StationScope()
) -> DataFrame:
    """Keep stations that pass every scope rule. Empty names become null, as they do once saved."""
    in_scope = stations.filter(all_of(scope_rules(scope).values()))
    return in_scope.replace("", None, subset="station_name")


def year_overlap_predicate(years: Years) -> str:
    """Return a SQL predicate for stations whose period overlaps ``years``, even partially."""
    return f"(begin_year <= {years.last:d} AND end_year >= {years.first:d})"


def filter_overlapping_years(
    stations: DataFrame, years: Years = STUDY_YEARS
) -> DataFrame:
    return stations.filter(year_overlap_predicate(years))


def filter_by_states_and_years(
    stations: DataFrame, states: Iterable[str], years: Years
) -> DataFrame:
    return filter_overlapping_years(stations, years).filter(is_in("state", states))


def filter_development_candidates(
    master: DataFrame, scope: DevelopmentScope = DevelopmentScope()
) -> DataFrame:
    return filter_by_states_and_years(master, scope.states, scope.years)


def sample_development_stations(
    master: DataFrame, scope: DevelopmentScope = DevelopmentScope()
) -> DataFrame:
    """Sample candidates deterministically, round-robin by state to keep the states balanced.

    ``state_rank`` orders each state's candidates by a hash of the station id; ``position`` is the
    overall selection order.
    """
    candidates = filter_development_candidates(master, scope).selectExpr(
        "*", "md5(station_id) AS lot"
    )
    ranked = top_n_per_group(
        candidates, ["state"], ["lot", "station_id"], scope.station_count, "state_rank"
    )
    return top_n_rows(ranked.drop("lot"), ["state_rank", "state"], scope.station_count)


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two masters, returning every station with its ``change_type`` and ``changed_columns``.

    Each row holds the station's new values, or its old values if it was removed.
    """
    value_columns = [name for name in schemas.STATIONS if name != "station_id"]
    record_struct = f"struct({', '.join(value_columns)})"
    joined = old.selectExpr("station_id", f"{record_struct} AS old").join(
        new.selectExpr("station_id", f"{record_struct} AS new"), "station_id", "full"
    )
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return joined.select(
        "station_id",
        *to_aliased_columns(
            **{name: f"coalesce(new, old).{name}" for name in value_columns},
            change_type="""CASE
                WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old = new THEN 'unchanged'
                ELSE 'changed'
            END""",
            changed_columns=f"IF(old != new, array_compact(array({diff_exprs})), array())",
        ),
    )
