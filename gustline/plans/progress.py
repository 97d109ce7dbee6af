"""Track completed stages so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from typing import Any

from gustline.sources.storage import Location

Record = dict[str, Any]

_SETTINGS_KEY = "settings"
_FINISHED_KEY = "finished"

log = logging.getLogger(__name__)


class ProgressTracker:
    """Stores one JSON checkpoint per stage, written only after the stage's output is complete."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    @classmethod
    def resume_or_start(cls, runs_dir: Location, settings: Record) -> ProgressTracker:
        """Resume the latest run if it is unfinished and its settings match, or start a new one.

        Older runs are never resumed, since a later run may have overwritten their tables.
        """
        settings = json.loads(json.dumps(settings, default=str))
        latest_id = max(
            (int(name) for name in runs_dir.names() if name.isdigit()), default=0
        )
        latest = cls(runs_dir / str(latest_id))
        if (
            latest.record(_SETTINGS_KEY) == settings
            and latest.record(_FINISHED_KEY) is None
        ):
            return latest
        new_run = cls(runs_dir / str(latest_id + 1))
        new_run._file(_SETTINGS_KEY).write_json(settings)
        return new_run

    def record(self, stage: str) -> Record | None:
        return self._file(stage).read_json() if self._file(stage).exists() else None

    def once(self, stage: str, run_stage: Callable[[], Record]) -> Record:
        """Return the stage's checkpointed result, or call ``run_stage`` and save its result."""
        record = self.record(stage)
        if record is None:
            record = run_stage()
            self._file(stage).write_json(record)
            log.info("%s done: %s", stage, record)
        else:
            log.info("%s was done before", stage)
        return record

    def finish(self) -> None:
        self._file(_FINISHED_KEY).write_json({})

    def _file(self, stage: str) -> Location:
        return self.folder / f"{stage}.json"
