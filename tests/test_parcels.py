"""Tests for parcels, the serialised row batches used to shuffle per-user rating lists. Ratings are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from reelforge import settings
from reelforge.operators.core.parcels import dealt, deserialise_blobs

PARTITION_BY_USER_CONFIG = {settings.GRID_COPIES.key: 0}


def test_serialisation_compresses_rows_losslessly():
    ids = [-(2**63), 2**63 - 1, *range(29_998)]
    batch = pa.record_batch(
        {"tile": [0, 1, 2] * 10_000, "id": ids, "stars": [0.1, 4.5] * 15_000}
    )
    blob_batches = list(dealt([batch[:7], batch[7:]]))
    assert [
        deserialise_blobs(blob_batch).to_pydict() for blob_batch in blob_batches
    ] == [batch[tile::3].drop_columns("tile").to_pydict() for tile in range(3)]
    assert sum(blob_batch.nbytes for blob_batch in blob_batches) < batch.nbytes / 10


def test_keyed_serialisation_preserves_extreme_keys_and_deduplicates_key_attributes():
    rng = random.Random(2)
    norms = {
        key: rng.random()
        for key in [-(2**63), 0, 2**63 - 1, *rng.sample(range(10**7), 2000)]
    }
    ids = rng.sample(list(norms) * 20, 20 * len(norms))
    batch = pa.record_batch(
        {"tile": [0] * len(ids), "id": ids, "norm": [norms[key] for key in ids]}
    )
    (unkeyed,), (keyed,) = dealt([batch]), dealt([batch], "id", ["norm"])
    assert (
        deserialise_blobs(keyed).to_pydict()
        == batch.drop_columns("tile").sort_by("id").to_pydict()
    )
    assert keyed.nbytes < unkeyed.nbytes / 4
