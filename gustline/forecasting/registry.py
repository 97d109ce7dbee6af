"""Versioned model registry. Each version is immutable and holds one model per horizon."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import asdict
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame

from gustline.config import TreeSettings
from gustline.schemas import Schema, create_small_dataframe
from gustline.session import map_concurrently
from gustline.sources.storage import Location

_VERSION_METADATA_FILE = "version.json"
_MODEL_METADATA_FILE = "model.json"
_MODEL_VERSIONS_SCHEMA: Schema = {"model_version": "bigint", "model_family": "string"}


class UnknownVersionError(LookupError):
    """Raised when the requested model version is missing from the registry or incomplete."""
