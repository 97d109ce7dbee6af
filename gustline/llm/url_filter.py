"""Point-in-time matching of captured URLs against blocklists and allowlists.

Each list is a changelog of timestamped entries, which are converted to validity intervals. Each
capture is expanded into candidate rule keys by combining its host suffixes and path prefixes. These
are equi-joined to the intervals on rule and time bucket, then filtered to those valid at fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    greatest,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    try_url_decode,
    when,
)

from gustline.llm.frames import join_skewed, pack_row
from gustline.operators.joins import join_lookup
from gustline.session import materialize

URL_FILTER_COLUMNS = ("blocked", "list_name", "rule", "listed_since")

# In ascending precedence, to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]*)$"

# A time bucket (``cell``) spans 16 ** scale ms. Open bounds use a sentinel beyond any timestamp.
_SCALE_BITS = 4
_UNBOUNDED_TIME = 1 << 55

_VALID_AT_CAPTURE_SQL = """if(capture.time IS NULL, valid_to IS NULL,
    coalesce(valid_from <= capture.time, true) AND coalesce(capture.time < valid_to, true))"""


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals in which each list blocks or allows a ``rule``.

    An entry has a ``list_name``, a ``pattern``, one of the ``ACTIONS``, an ``effective_at`` time
    and an optional ``expires_at``. A pattern is a host with an optional path, and also matches
    subdomains and subpaths. An entry is valid until it expires or is superseded by a newer one for
    the same list and rule. Null bounds are open, so an undated entry has no start time.
    Entries without a host or a known action are ignored, and duplicates have no effect.
    """
    expiry_sql = "expires_at" if "expires_at" in entries.columns else "NULL"
    parsed_entries = entries.select(
        "list_name",
        *_parse_url("pattern"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("precedence"),
        expr("timestamp(effective_at) AS valid_from"),
        expr(f"timestamp({expiry_sql}) AS expiry"),
    )
    rule_changes = (
        parsed_entries.filter("size(labels) > 0 AND precedence > 0")
        .withColumn("rule", _rule_key(col("labels"), col("segments")))
        .withColumns({"n_labels": size("labels"), "n_segments": size("segments")})
        .groupBy("list_name", "rule", "n_labels", "n_segments", "valid_from")
        .agg(
            expr("max(struct(precedence, expiry IS NULL AS lasts, expiry)) AS decision")
        )
    )
    return (
        _with_next_change(rule_changes)
        .withColumn("valid_to", least("decision.expiry", "next_change"))
        .filter("decision.precedence > 1 AND coalesce(valid_from < valid_to, true)")
        .selectExpr(
            "list_name",
            "rule",
            "n_labels",
            "n_segments",
            f"decision.precedence = {len(ACTIONS)} AS blocks",
            "valid_from",
            "valid_to",
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Check each ``url`` against the list entries that were valid at its ``fetched_at`` time.

    Adds a ``blocked`` flag and the ``list_name``, ``rule`` and ``listed_since`` of the best match.
    Matches are ranked by longest host, then longest path, then block over allow, then list name.
    Hosts are lowercased and paths percent-decoded, then compared by whole labels and segments.
    Scheme, user, port and query are ignored.

    A URL that is unmatched, null or missing a host is not blocked and has null match columns. A
    capture without a timestamp is checked against entries with no end time. All rows are returned,
    and duplicate rows get the same result.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    # Wrap the join key in a struct to make the join null-safe.
    capture_key = expr(
        "struct(string(url) AS url, timestamp(fetched_at) AS time) AS capture"
    )
    keyed_captures = captures.select(
        pack_row(captures, URL_FILTER_COLUMNS), capture_key
    )
    candidate_rules = (
        keyed_captures.select("capture", *_parse_url("capture.url"))
        .filter("size(labels) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(labels), {max_labels or 1}))) AS n_labels",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_segments or 0}))) AS depth",
        )
        .withColumn("labels", expr("slice(labels, -n_labels, n_labels)"))
        .select("capture", _rule_key(col("labels"), expr("slice(segments, 1, depth)")))
    )
    priority_sql = "struct(-n_labels, -n_segments, NOT blocks AS allows, list_name, rule, valid_from)"
    best_matches = materialize(
        join_candidate_intervals(candidate_rules, intervals)
        .filter(_VALID_AT_CAPTURE_SQL)
        .groupBy("capture")
        .agg(expr(f"min({priority_sql}) AS entry"))
    )
    return join_skewed(
        keyed_captures, best_matches, ["capture"], "string(row)", "left"
    ).selectExpr(
        "row.*",
        "coalesce(NOT entry.allows, false) AS blocked",
        "entry.list_name",
        "entry.rule",
        "entry.valid_from AS listed_since",
    )


def join_candidate_intervals(
    candidate_rules: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Join each candidate ``rule`` of a ``capture`` to its intervals near ``capture.time``.

    Each interval is assigned to one or two time buckets, at the finest scale whose buckets are at
    least as long as the interval. Intervals for a given list and rule do not overlap, so a bucket
    holds at most about 16 of them. This bounds the join fan-out per scale, regardless of how long
    the rule's history is.
    """

    def build_bucket_sql(millis: str) -> str:
        return f"shiftright({millis}, {_SCALE_BITS} * scale)"

    scaled_intervals = intervals.selectExpr(
        "*",
        f"coalesce(unix_millis(valid_from), -{_UNBOUNDED_TIME}) AS low",
        f"coalesce(unix_millis(valid_to), {_UNBOUNDED_TIME}) AS high",
        f"int(ceil(length(bin(high - low)) / {_SCALE_BITS})) AS scale",
    )
    rule_scales = scaled_intervals.groupBy("rule").agg(
        collect_set("scale").alias("scales")
    )
    buckets_sql = f"explode(sequence({build_bucket_sql('low')}, {build_bucket_sql('high')})) AS cell"
    bucketed_intervals = scaled_intervals.selectExpr(
        *intervals.columns, "scale", buckets_sql
    )
    probes = (
        join_lookup(
            candidate_rules, materialize(rule_scales), "rule", spread_by="capture"
        )
        .selectExpr("capture", "rule", "explode(scales) AS scale")
        .withColumn(
            "cell",
            expr(
                build_bucket_sql(
                    f"coalesce(unix_millis(capture.time), {_UNBOUNDED_TIME})"
                )
            ),
        )
    )
    return join_lookup(
        probes,
        materialize(bucketed_intervals),
        ["rule", "scale", "cell"],
        spread_by="capture",
    )


def _with_next_change(rule_changes: DataFrame) -> DataFrame:
    """Add ``next_change`` per list and rule. To limit skew, the history window has one row per day."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_changes = rule_changes.selectExpr(
        "*", "struct(list_name, rule, date(valid_from) AS date) AS day"
    )
    history_window = Window.partitionBy("day.list_name", "day.rule").orderBy("day.date")
    daily_changes = keyed_changes.groupBy("day").agg(
        F.min("valid_from").alias("first_change")
    )
    daily_changes = daily_changes.select(
        "day", lead("first_change").over(history_window).alias("later_change")
    )
    next_same_day = lead("valid_from").over(
        Window.partitionBy("day").orderBy("valid_from")
    )
    return keyed_changes.join(daily_changes, "day").withColumn(
        "next_change", coalesce(next_same_day, "later_change")
    )


def _parse_url(url: str) -> tuple[Column, Column]:
    """Parse a URL column into host ``labels`` and path ``segments``. An IP address is one label."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = rtrim(regexp_extract(url, _URL_PATTERN, 2))
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )
    labels = F.filter(labels, lambda label: ~label.isin("", "*"))
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    raw_segments = F.filter(
        split(decoded_path, "/"), lambda segment: ~segment.isin("", ".")
    )
    segments = aggregate(raw_segments, array().cast("array<string>"), resolve_segment)
    return labels.alias("labels"), segments.alias("segments")


def _rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments).alias("rule")
