"""Report decoding and cleaning. Some fields are intentionally malformed."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.config import PLAUSIBLE_RANGES, QualityPolicy, Years
from gustline.operators import cleaning, decoding, quality
from gustline.schemas import DECODED_WEATHER, SchemaError
from tests import awkward, rows
from tests.rows import A, report
from tests.support import assert_same_rows, to_sorted_tuples, values

# Each case is (raw field, measurement column, [(raw text, decoded value, cleaned value), ...]).
CASES = [
    (
        "wnd",
        "wind_speed_ms",
        [
            ("100,1,N,0129,1", 12.9, 12.9),
            ("999,9,N,9999,9", None, None),
            ("999,9,C,0000,5", 0.0, 0.0),
            ("200,1,N,0062,3", 6.2, None),
            ("200,1,N,0901,1", 90.1, None),
            ("200,1,N,00x2,1", None, None),
            ("200,1,N,0062", None, None),
        ],
    ),
    (
        "wnd",
        "wind_direction_deg",
        [
            ("360,1,N,0062,3", 360, 360),
            ("361,1,N,0062,1", 361, None),
            ("999,1,C,0000,1", None, None),
        ],
    ),
    ("tmp", "temperature_c", [("-0932,5", -93.2, -93.2), ("+9999,1", None, None)]),
    ("dew", "dew_point_c", [("+0368,1", 36.8, 36.8), ("-9999,1", -999.9, None)]),
    (
        "vis",
        "visibility_m",
        [("009999,1,9,9", 9999, 9999), ("999999,1,9,9", None, None)],
    ),
    (
        "cig",
        "ceiling_height_m",
        [("00450,1,9,N", 450, 450), ("99999,1,9,N", None, None)],
    ),
    (
        "slp",
        "sea_level_pressure_hpa",
        [("09999,1", 999.9, 999.9), ("99999,1", None, None)],
    ),
]


@pytest.mark.parametrize(
    "field, name, cases", CASES, ids=[name for _, name, _ in CASES]
)
def test_handles_sentinels_quality_flags_and_range_checks(spark, field, name, cases):
    raw_values, expected_decoded, expected_cleaned = map(list, zip(*cases))
    raw_df = rows.reports(
        spark, [report(hour, **{field: text}) for hour, text in enumerate(raw_values)]
    )
    bronze_df = decoding.bronze(raw_df)
    assert values(bronze_df, name, by="observed_at") == expected_decoded
    assert (
        values(cleaning.clean_reports(bronze_df), name, by="observed_at")
        == expected_cleaned
    )


def reference_decode_wind(text):
    subfields = text.split(",")
    if len(subfields) != 5:
        return (None,) * 5
    direction, speed = (
        (
            int(subfield)
            if re.fullmatch("[+-]?[0-9]{1,9}", subfield) and int(subfield) != sentinel
            else None
        )
        for subfield, sentinel in ((subfields[0], 999), (subfields[3], 9999))
    )
    return (
        direction,
        subfields[1],
        subfields[2],
        None if speed is None else speed / 10,
        subfields[4],
    )


SUBFIELD_STRATEGY = st.text("0199999+- .e\né", max_size=11) | st.integers(
    -20, 10**10
).map(str)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(SUBFIELD_STRATEGY, min_size=4, max_size=6).map(",".join),
        min_size=30,
        max_size=60,
    )
)
def test_wind_decoding_matches_reference_implementation(spark, texts):
    raw_df = rows.reports(spark, [report(0, wnd=text) for text in texts])
    wind_columns = [name for name in DECODED_WEATHER if name.startswith("wind")]
    for text, *decoded in (
        decoding.decode_fields(raw_df, ["wnd"]).select("wnd", *wind_columns).collect()
    ):
        assert tuple(decoded) == reference_decode_wind(text)


def test_timestamp_parsing_is_strict(spark):
    invalid_timestamps = [
        "2019-02-29T00:00:00",
        "2020-02-29T24:00:00",
        "2020-02-29 23:59:59",
        "2020-02-29T23:59",
        " 2020-02-29T23:59:59",
        "2020-02-29T23:59:59+01",
    ]
    raw_df = rows.reports(
        spark,
        [report(0, date_text=t) for t in ["2020-02-29T23:59:59", *invalid_timestamps]],
    )
    actual = to_sorted_tuples(decoding.bronze(raw_df), "observed_at", "year")
    assert actual == [
        (datetime(2020, 2, 29, 23, 59, 59), 2020),
        *[(None, None)] * len(invalid_timestamps),
    ]


def test_bronze_year_partitioning_handles_null_and_ancient_timestamps(spark, warehouse):
    date_texts = [None, "1500-01-01T00:00:00", "2019-01-01T00:00:00"]
    bronze_df = decoding.bronze(
        rows.reports(spark, [report(0, date_text=text) for text in date_texts])
    )
    assert_same_rows(warehouse.bronze.overwrite(bronze_df).read_checked(), bronze_df)
    assert {"year=1500", "year=2019"} < set(warehouse.bronze.location.names())


def test_schema_error_lists_missing_and_mistyped_core_columns(spark):
    raw_df = rows.reports(spark, [report(0)])
    with pytest.raises(SchemaError, match="wnd, slp"):
        decoding.bronze(raw_df.drop("wnd", "slp", "rem"))
    with pytest.raises(SchemaError, match="station is bigint, not string"):
        decoding.bronze(raw_df.withColumn("station", raw_df.station.cast("bigint")))


def test_cleaning_is_idempotent_and_matches_quality_report(spark):
    bronze_df = decoding.bronze(rows.reports(spark, awkward.EDGE_CASE_REPORTS))
    cleaned_df = cleaning.clean_reports(bronze_df)
    assert_same_rows(cleaning.clean_reports(cleaned_df), cleaned_df)
    cleaned_table = cleaned_df.toArrow()
    for (
        name,
        total_count,
        *invalid_counts,
        valid_count,
        _,
    ) in quality.build_quality_report(bronze_df).collect():
        assert (
            sum(invalid_counts)
            == total_count - valid_count
            == cleaned_table[name].null_count
        )


def test_silver_applies_custom_rules_and_uses_station_master_location(spark, master):
    raw_df = rows.reports(
        spark,
        [
            report(0, wnd="100,1,N,0100,A", latitude=0.0),
            report(1, wnd="100,1,N,0101,A"),
            report(2, wnd="100,1,N,0050,1"),
            report(3, station="unlisted"),
            report(24),
        ],
    )
    policy = QualityPolicy(("A",), PLAUSIBLE_RANGES | {"wind_speed_ms": (0, 10)})
    silver_df = cleaning.silver(
        decoding.bronze(raw_df), master, policy, Years(2019, 2019)
    )
    assert to_sorted_tuples(silver_df, "station_id", "latitude", "wind_speed_ms") == [
        (A, 31.0, 10.0),
        (A, 31.0, None),
        (A, 31.0, None),
    ]
    assert_same_rows(
        cleaning.build_silver_from_raw(raw_df, master, policy, Years(2019, 2019)),
        silver_df,
    )
