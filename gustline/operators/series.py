"""Windows and runs over hourly series that have gaps.

A series has at most one row per clock hour. It is cut into blocks of time, so that a long one is
shared between tasks and no window holds more than a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gustline.functions import clock
from gustline.functions.sql import assign, to_aliased_columns
from gustline.operators.ordering import in_time_ranges

# With a week of margin, a block stays below the 4096 rows that a window keeps in plain memory.
BLOCK_HOURS = 3840


@dataclass(frozen=True)
class WindowFrame:
    """An aggregate over the hours from ``first`` to ``last``, counted from the current one.

    Offsets are clock hours, not rows, so a frame never reaches across a gap.
    """

    aggregate: str
    first: int
    last: int


def offset_frame(column: str, hours: int) -> WindowFrame:
    """The value exactly ``hours`` later, or earlier if negative; null if that hour has no row."""
    return WindowFrame(f"max({column})", hours, hours)


def trailing_frame(aggregate: str, hours: int) -> WindowFrame:
    """An aggregate over the last ``hours`` clock hours, the current one included."""
    return WindowFrame(aggregate, 1 - hours, 0)


def get_frame_extent(frames: Mapping[str, WindowFrame]) -> tuple[int, int]:
    """How many hours the frames look back and ahead."""
    return (
        max([0, *(-frame.first for frame in frames.values())]),
        max([0, *(frame.last for frame in frames.values())]),
    )


def with_window_columns(
    hourly: DataFrame, frames: Mapping[str, WindowFrame], by_time: bool = False
) -> DataFrame:
    """Add a column per frame over each station's ``hour_start``, with one shuffle for all.

    A row near the edge of its block is also lent to the blocks that can see it, and those copies
    are dropped afterwards. With ``by_time``, the blocks are dealt out ``in_time_ranges``.
    """
    back, ahead = get_frame_extent(frames)
    seen_from = f"sequence({_block_id_expr(f'hour_no - {ahead:d}')}, {_block_id_expr(f'hour_no + {back:d}')})"
    windows = [f"""{frame.aggregate} OVER (
            PARTITION BY station_id, block ORDER BY hour_no
            RANGE BETWEEN {_frame_bound_sql(frame.first)} AND {_frame_bound_sql(frame.last)}
        ) AS {name}""" for name, frame in frames.items()]
    numbered = hourly.selectExpr("*", f"{clock.epoch_hour('hour_start')} AS hour_no")
    blocks = numbered.selectExpr("*", f"explode({seen_from}) AS block")
    return (
        (in_time_ranges(blocks, "block") if by_time else blocks)
        .selectExpr("*", *windows)
        .filter(f"block = {_block_id_expr('hour_no')}")
        .drop("hour_no", "block")
    )


def find_consecutive_runs(
    hours: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, str] | None = None,
    min_hours: int = 1,
) -> DataFrame:
    """Each key's maximal runs of consecutive ``hour_start`` that last at least ``min_hours``.

    Gives the key, ``first_hour``, ``last_hour``, ``hour_count`` and the ``measures``, which map
    a column to ``sum``, ``min`` or ``max``. Runs are found within each block first. Only those
    that are long enough or touch an edge go on to be joined across blocks.
    """
    measures = measures or {}
    hour_no = clock.epoch_hour("hour_start")
    singles = assign(
        hours, last_no=hour_no, hour_count="1L", block=_block_id_expr(hour_no)
    )
    pieces = _merge_adjacent_runs(singles, [*key, "block"], measures).filter(
        f"""hour_count >= {min_hours:d}
            OR {_block_id_expr('last_no + 1')} != block
            OR {_block_id_expr('last_no - hour_count')} != block"""
    )
    runs = _merge_adjacent_runs(pieces, key, measures).filter(
        f"hour_count >= {min_hours:d}"
    )
    return runs.selectExpr(
        *key,
        f"{clock.from_epoch_hour('last_no - hour_count + 1')} AS first_hour",
        f"{clock.from_epoch_hour('last_no')} AS last_hour",
        "hour_count",
        *measures,
    )


def _merge_adjacent_runs(
    pieces: DataFrame, key: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Pieces belong to one run when the same number of uncovered hours lies before them."""
    covered = f"""sum(hour_count) OVER (
        PARTITION BY {', '.join(key)} ORDER BY last_no ROWS UNBOUNDED PRECEDING
    )"""
    return (
        pieces.selectExpr("*", f"last_no - {covered} AS uncovered")
        .groupBy(*key, "uncovered")
        .agg(
            *to_aliased_columns(
                last_no="max(last_no)",
                hour_count="sum(hour_count)",
                **{name: f"{function}({name})" for name, function in measures.items()},
            )
        )
        .drop("uncovered")
    )


def _block_id_expr(hour_no: str) -> str:
    return f"floor(({hour_no}) / {BLOCK_HOURS})"


def _frame_bound_sql(offset: int) -> str:
    return f"{-offset:d} PRECEDING" if offset < 0 else f"{offset:d} FOLLOWING"
