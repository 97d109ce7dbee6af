"""Point-in-time URL filtering against block and allow lists. All hosts and lists are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gustline.llm.url_filter import (
    flag_blocked_captures,
    join_candidate_intervals,
    build_validity_intervals,
)
from tests.llm.corpus import TextGenerator, collect_sorted_by_id
from tests.support import session_settings, to_sorted_tuples


def timestamp_at_day(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)
    )


def create_list_entries_df(spark, records):
    rows = [
        (name, pattern, action, timestamp_at_day(start), timestamp_at_day(end))
        for name, pattern, action, start, end in records
    ]
    timestamp_fields = "effective_at timestamp, expires_at timestamp"
    return spark.createDataFrame(
        rows, f"list_name string, pattern string, action string, {timestamp_fields}"
    )


def create_captures_df(spark, records):
    rows = [
        (capture_id, url, timestamp_at_day(day))
        for capture_id, (url, day) in enumerate(records)
    ]
    return spark.createDataFrame(rows, "id long, url string, fetched_at timestamp")


def test_builds_validity_intervals_from_list_entries(spark):
    entries = [
        ("x", "a.test", "block", None, None),
        ("x", "a.test", "allow", None, None),
        ("x", "A.test.", "remove", 3, None),
        ("x", "*.a.test", "block", 5, 7),
        ("x", "a.test", "remove", 9, None),
        ("x", "a.test", "block", 9, None),
        ("x", "a.test", "block", 9, None),
        ("x", None, "block", 1, None),
        ("x", "b.test", "ponder", 1, None),
    ]
    intervals_df = build_validity_intervals(
        create_list_entries_df(spark, entries)
    ).selectExpr(
        "rule", "blocks", "day(valid_from) - 1 AS since", "day(valid_to) - 1 AS until"
    )
    assert to_sorted_tuples(intervals_df) == [
        ("a.test", True, *interval) for interval in [(5, 7), (9, None), (None, 3)]
    ]


def test_urls_are_normalized_before_rule_matching(spark):
    rules = ["bad.test", "ok.test/a b", "10.0.0.1", "0.2"]
    entries = [(None, rule, "block", 0, None) for rule in rules]
    expected = {
        " HTTPS://user:x@WWW.Bad.Test.:8080?q=1": True,
        "bad.test/page": True,
        "http://ok.test//x/.././a%20b/c#top": True,
        "http://10.0.0.1:80/": True,
        "http://10.0.0.2/": False,
        "http://notbad.test/": False,
        "http://bad.test@ok.test/?to=http://bad.test": False,
        "http://ok.test/a%20bc%": False,
        "http://[::1]/": False,
        "": False,
        None: False,
    }
    captures_df = create_captures_df(spark, [(url, 1) for url in expected])
    actual = collect_sorted_by_id(
        flag_blocked_captures(captures_df, create_list_entries_df(spark, entries)), "id"
    )
    assert {row.url: row.blocked for row in actual} == expected


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_url_filter_matches_reference_implementation(spark, broadcast_limit):
    rng = TextGenerator(23)
    hosts = ["a.test", "b.a.test", "c.b.a.test", "d.test"]
    paths = ["", "/x", "/x/y"]
    host_paths = [(host, path) for host in hosts for path in paths]
    actions = ["remove", "allow", "block"]
    entries = [
        (rng.choice("pq"), rng.choice(host_paths), rng.choice(actions), start, end)
        for start in rng.choices(range(20), k=50)
        for end in [rng.choice([None, None, start + 3])]
    ]
    captures = [
        (rng.choice(host_paths), rng.choice([None, *range(22)])) for _ in range(400)
    ]

    def replay_entries(host_path, day):
        state, day = {}, 99 if day is None else day
        for name, rule, action, start, end in sorted(
            entries,
            key=lambda entry: (entry[3], actions.index(entry[2]), entry[4] or 99),
        ):
            rule_matches = f".{host_path[0]}".endswith(f".{rule[0]}") and host_path[
                1
            ].startswith(rule[1])
            if rule_matches and start <= day:
                state[name, rule] = action if end is None or day < end else "remove"
        active_rules = [
            (-len(host), -len(path), action == "allow", name, host + path)
            for (name, (host, path)), action in state.items()
            if action != "remove"
        ]
        *_, is_allowed, name, rule = min(active_rules, default=(True, None, None))
        return not is_allowed, name, rule

    captures_df = create_captures_df(
        spark, [(f"http://{host}{path}", day) for (host, path), day in captures]
    )
    entries_df = create_list_entries_df(
        spark, [(name, "".join(rule), *rest) for name, rule, *rest in entries]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = collect_sorted_by_id(
            flag_blocked_captures(captures_df, entries_df), "id"
        )
    assert [(r.blocked, r.list_name, r.rule) for r in actual] == [
        replay_entries(*capture) for capture in captures
    ]


def test_candidate_intervals_per_capture_are_bounded_for_long_history(spark):
    # Alternate between blocked and unblocked every three hours, spanning the Unix epoch.
    start_day = (datetime(1970, 1, 1, tzinfo=UTC) - timestamp_at_day(0)).days - 250
    entries = [
        ("x", "a.test", ["block", "remove"][n % 2], start_day + n / 8, None)
        for n in range(4001)
    ]
    steps = range(-3, 8010, 7)
    entries_df = create_list_entries_df(spark, entries)
    captures_df = create_captures_df(
        spark, [("a.test", start_day + step / 16) for step in steps]
    )
    expected = [step >= 8000 or (step >= 0 and step % 4 < 2) for step in steps]
    assert [
        row.blocked
        for row in collect_sorted_by_id(
            flag_blocked_captures(captures_df, entries_df), "id"
        )
    ] == expected

    capture_rules_df = captures_df.selectExpr(
        "struct(url, fetched_at AS time) AS capture", "url AS rule"
    )
    candidate_counts_df = (
        join_candidate_intervals(capture_rules_df, build_validity_intervals(entries_df))
        .groupBy("capture")
        .count()
    )
    assert candidate_counts_df.agg(F.max("count")).first()[0] <= 18


def test_handles_empty_inputs_duplicate_rows_and_column_name_collisions(spark):
    captures_df = create_captures_df(spark, [("http://a.test/" + "x/" * 5000, 1)])
    captures_df = captures_df.union(captures_df).withColumns(
        {"capture": lit("mine"), "Blocked": lit("stale")}
    )
    entries_df = create_list_entries_df(
        spark, [("x", "a.test", "block", 0, None)]
    ).drop("expires_at")
    assert (
        to_sorted_tuples(
            flag_blocked_captures(captures_df, entries_df), "capture", "blocked"
        )
        == [("mine", True)] * 2
    )
    assert (
        to_sorted_tuples(
            flag_blocked_captures(captures_df, entries_df.limit(0)), "blocked"
        )
        == [(False,)] * 2
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
