"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it, even inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def literal(value: Any, schema: str) -> Column:
    """Build one literal from nested lists and dicts, which is much cheaper to plan than a literal per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)
