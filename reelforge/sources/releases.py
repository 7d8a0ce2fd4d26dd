"""Versioned releases of models and rules. Each gets a new directory, and a pointer file selects the one to serve."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reelforge.sources import files

_POINTER = "release.json"


def new_release_name() -> str:
    """Return a unique release path, relative to the serving directory."""
    return f"releases/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, base_dir: str, release: str) -> None:
    """Atomically point ``base_dir`` at a release. Earlier releases are kept, so republishing one rolls back."""
    files.replace_json(
        spark, files.join_path(base_dir, _POINTER), {"ready": True, "release": release}
    )


def resolve_release_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the published release, or ``base_dir`` itself if none is published."""
    pointer = files.join_path(base_dir, _POINTER)
    return (
        files.join_path(base_dir, files.read_json(spark, pointer)["release"])
        if files.exists(spark, pointer)
        else base_dir
    )
