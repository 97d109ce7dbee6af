"""Small synthetic input tables covering malformed data and edge cases."""

from __future__ import annotations

import math
import random
from pathlib import Path

from gustline.schemas import ARCHIVE_HEADER
from tests import rows
from tests.rows import (
    A,
    B,
    C,
    timestamp_at_hour,
    format_csv_line,
    format_csv_text,
    forecast,
    listing,
    report,
)

CORE_HEADER = list(ARCHIVE_HEADER)

LISTINGS = [
    *rows.LISTINGS,
    listing(1),
    listing(1, begin_ymd="19700101", end_ymd="19891231", state="CA"),
    listing(2, lat="32.5", station_name=None),
    listing(4, usaf="\t000004 ", station_name=' Ñandú, "OLD" \\ SITE ', state="tx"),
    listing(5, station_name="  ", lat="3.1001e1", elev_m="-0999.0"),
    listing(6, station_name="TWO\nLINES", lat="31.0035", elev_m="1e999", state=" NA "),
    listing(7, ctry=None, lon="-000.000"),
    listing(8, ctry="us", state="N/A", begin_ymd="1990011"),
    listing(9, state="AK", lat="61", lon="-150", end_ymd="19990230"),
    listing(
        10, state="CA", lat="24.5", lon="-125", begin_ymd="20210101", end_ymd="19950101"
    ),
    listing(11, lat="NaN"),
    listing(12, lat="31.0d"),
    listing(13, wban="null"),
    listing(14, begin_ymd="00000101"),
    dict.fromkeys(rows.HISTORY_SCHEMA),
]

NEXT_LISTINGS = [
    listing(1, state=" TX\t"),
    listing(2, lat="32.5", station_name="station 2", elev_m=None, end_ymd="20260131"),
    listing(3, state="HI"),
    listing(5, station_name=None, lat="31.001", elev_m="-999"),
    listing(20),
]


def _build_report_series() -> list[dict]:
    """Generate 20 days of reports for 3 stations, with gaps, a stuck sensor, a lull and a ramp."""
    rng = random.Random(5)
    reports = []
    for station in (A, B, C):
        for hour in range(-240, 240):
            if rng.random() < 0.03 or (station == B and 15 <= hour < 35):
                continue
            speed = (
                5
                + 2 * math.sin(hour / 3.8)
                + rng.random()
                + (6 if hour % 97 < 3 else 0)
            )
            if station == C and 10 <= hour < 60:
                speed = 1.5 if hour < 40 else rng.choice([0, 1, 2])
            for minute in rng.sample([0, 20, 52], rng.choice([1, 1, 2])):
                reports.append(
                    report(
                        hour + minute / 60,
                        speed,
                        rng.randrange(0, 361, 10),
                        station=station,
                        tmp=f"{rng.randrange(-50, 300):+05d},1",
                        slp=f"{rng.randrange(9990, 10200):05d},{rng.choice('1111111153')}",
                        received_at=timestamp_at_hour(
                            hour + rng.choice([-1, 12, 24, 49, 900])
                        ),
                    )
                )
    return reports


EDGE_CASE_REPORTS = [
    *(
        report(1, date_text=text)
        for text in (
            None,
            "",
            "2019-02-30T10:00:00",
            "2019-12-31T24:00:00",
            "2019-12-31T23:59:60",
            "2019-12-31 10:00:00",
            "2019-12-31T10:00:00\n",
            "2019-12-31T10:00:00Z",
            "0000-01-01T00:00:00",
            "1994-12-31T23:59:59",
            "1995-01-01T00:00:00",
            "2018-12-31T23:10:00",
            "2019-01-01T00:10:00",
            "2025-12-31T23:59:59",
            "2026-01-01T00:00:00",
        )
    ),
    *(
        report(2, wnd=text)
        for text in (
            None,
            "",
            ",,,,",
            "200,1",
            "200,1,N,0062,1,1",
            "999,9,C,0000,5",
            "+999,1,N,09999,1",
            "400,1,N,0950,1",
            "360,1,N,0900,1",
            "200,,N, 062,",
            "200,1,N,00x2,1",
            "200,a,N,-001,1",
            "200,1,N,0000000062,1",
            "٢٠٠,1,N,62.0,1",
        )
    ),
    report(
        3, tmp="-9999,1", dew="+0369,1", vis="-00001,1,9,9", cig="9,1", slp="09999,5"
    ),
    report(3, report_type=None, source_code=None, aa1=" ", rem="", call_sign="99999"),
    report(3, report_type=None, wnd=None, received_at=timestamp_at_hour(500)),
    report(300, 2, 350),
    report(300.5, 4, 10),
    report(301, 3, 90),
    report(301.5, 3, 270),
    *[report(302)] * 3,
    report(4, station="unlisted", latitude=None),
    report(4, station="00000999999", latitude=math.nan),
    report(4, station="00001099999", longitude=math.inf),
    report(4, station="00000599999", wnd=None),
    report(4, 0, station="00000499999"),
]

_VALID_CSV_LINE = format_csv_line([report(1)[name] for name in ARCHIVE_HEADER.values()])

ARCHIVE = {
    f"2019/{A}.csv": format_csv_text(
        [report(0), report(0), report(30), report(1, station=B)]
    ),
    f"2020/{A}.csv": format_csv_text(
        [
            report(30, aa1="01,0004", rem='say "hi", \\', latitude="31.x"),
            report(31, aa1=""),
        ],
        ["REM", *reversed(CORE_HEADER), "AA1", "AA1"],
        end="\r\n",
    ),
    f"2019/{B}.csv": "\n\r\n"
    + ",".join(CORE_HEADER)
    + "\n".join(
        [
            "",
            _VALID_CSV_LINE,
            "",
            _VALID_CSV_LINE + ",",
            _VALID_CSV_LINE[:-1],
            '"a"b' + _VALID_CSV_LINE[13:],
            " ",
            _VALID_CSV_LINE,
        ]
    ),
    f"2020/{B}.csv": "",
    f"2018/{B}.csv": "\n\n",
    f"2019/{C}.csv": format_csv_text([], [*CORE_HEADER, "OB1"]),
    f"2020/{C}.csv": format_csv_text(
        [report(30)], [name.replace("WND", "wnd") for name in CORE_HEADER]
    ),
    f"resent/2019/{A}.csv": format_csv_text(
        [report(2, date_text="unknown"), report(2, station=None)]
    ),
    "unsorted/81992099999.csv": format_csv_text([report(2)]) * 2,
    "_resent/.hidden.csv": "\ufeff" + format_csv_text([report(5)]),
    "unsorted/stray quotes.csv": "\n".join(
        [
            ",".join([*CORE_HEADER, 'A"B"C', 'D"', "REM"]),
            _VALID_CSV_LINE + ',OLD "X, Y" FIELD,,',
            _VALID_CSV_LINE,
        ]
    ),
    "odd folder/_100% [new].csv": format_csv_text(
        [report(3, station_name="Ñandú " * 3000)]
    ),
    f"2019/{A}_OLD.CSV": format_csv_text([report(4)]),
    f"2019/{A}.csv.tmp": format_csv_text([report(4)]),
}

FORECASTS = [
    *(
        forecast(
            hour, 3 + (hour / 24 + version) % 5, **overrides, model_version=version
        )
        for hour in range(-96, 96, 24)
        for version in (1, 2, 3, 4, 5)
        for overrides in ({}, {"station_id": B, "horizon_h": 48}, {"station_id": C})
        if (hour // 24 + version) % 7
    ),
    forecast(0, -2.0, written_at=timestamp_at_hour(50)),
    forecast(0, -1.0, written_at=timestamp_at_hour(50)),
    forecast(24, 9.0),
    *(
        forecast(48, invalid_speed, written_at=timestamp_at_hour(99))
        for invalid_speed in (None, math.nan, math.inf)
    ),
    *(forecast(0, 4.0, horizon_h=hours) for hours in (23, 30, 73)),
    forecast(0, 4.0, model_version=40),
    forecast(0, 4.0, issue_time=timestamp_at_hour(0.5)),
    forecast(0, 4.0, station_id="unlisted", horizon_h=72),
]

REPORTS = _build_report_series() + EDGE_CASE_REPORTS


def write(folder: Path) -> str:
    return rows.write_inputs(
        folder,
        station_history=LISTINGS,
        station_history_next=NEXT_LISTINGS,
        observations=REPORTS,
        archive_files=rows.make_archive_file_rows(ARCHIVE),
        issued_forecasts=FORECASTS,
        model_versions=rows.MODEL_VERSION_ROWS,
    )
