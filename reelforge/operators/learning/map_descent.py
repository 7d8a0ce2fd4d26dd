"""Block-wise t-SNE gradient descent, which updates one block of points while all other blocks stay fixed.

Each point is attracted to its neighbours and repelled by all points. Repulsion is computed by one convolution over a
mesh that aggregates all blocks (Linderman et al., 2019), so the cost of a step does not grow with the embedding size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelforge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MESH_SIDE = 128
_MOMENTUM = 0.8
# Damp the update: two blocks that attract each other would just swap positions if both took a full step.
_STEP_FRACTION = 0.75


@dataclass(frozen=True)
class Mesh:
    """A square grid of nodes ``spacing`` apart, with its origin at ``corner``. Positions are complex numbers."""

    corner: complex
    spacing: float

    def shares(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's four surrounding nodes and bilinear weights, clamping positions to the mesh bounds."""
        offsets = (positions - self.corner) / self.spacing
        (x, y), (column, row) = np.modf(
            np.clip([offsets.real, offsets.imag], 0, MESH_SIDE - 1.001)
        )
        nodes = (column * MESH_SIDE + row).astype(np.int64) + np.array(
            [[0], [1], [MESH_SIDE], [MESH_SIDE + 1]]
        )
        return nodes, np.array([(1 - x) * (1 - y), (1 - x) * y, x * (1 - y), x * y])

    def spectra(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Fourier transforms of the Student-t similarity kernel and the repulsive force kernel."""
        offsets = np.fft.ifftshift(np.arange(-MESH_SIDE, MESH_SIDE)) * self.spacing
        deltas = (offsets[:, None] + 1j * offsets).astype(np.complex64)
        similarity = 1 / (1 + np.abs(deltas) ** 2)
        return np.fft.fft2(similarity).real, np.fft.fft2(deltas * similarity**2)


class Repulsion:
    """Repulsive forces on a block. ``masses`` holds per-node totals of all points, with this block at ``start``."""

    def __init__(self, mesh: Mesh, masses: np.ndarray, start: np.ndarray):
        self._mesh = mesh
        self._others = masses - _sum_by_node(*mesh.shares(start))
        self._closeness, self._push = mesh.spectra()

    def at(self, positions: np.ndarray) -> np.ndarray:
        nodes, weights = self._mesh.shares(positions)
        masses = self._others + _sum_by_node(nodes, weights)
        density = (
            (masses / masses.sum()).astype(np.complex64).reshape(MESH_SIDE, MESH_SIDE)
        )
        spectrum = np.fft.fft2(density, self._push.shape)
        mean_similarity = np.mean(
            (spectrum.real**2 + spectrum.imag**2) * self._closeness
        )
        field = np.fft.ifft2(spectrum * self._push)[:MESH_SIDE, :MESH_SIDE].ravel()
        return (field[nodes] * weights).sum(0) / mean_similarity


def run_gradient_descent(
    block: pa.Table,
    coords: pa.Table,
    mesh: Mesh,
    masses: np.ndarray,
    exaggerations: Sequence[float],
) -> pa.Table:
    """Run one gradient step per exaggeration factor and return the block's ``point``, ``x`` and ``y`` columns.

    ``block`` lists each point's neighbours in ``other`` and ``weight``. ``coords`` holds point and neighbour positions.
    """
    block, coords = block.sort_by("point"), coords.sort_by("point")
    neighbours, weights = (block[name].combine_chunks() for name in ("other", "weight"))
    degrees = neighbours.value_lengths().to_numpy()
    weights = weights.flatten().to_numpy()
    ids = coords["point"].to_numpy()
    block_idx = ids.searchsorted(block["point"].to_numpy())
    neighbour_idx = ids.searchsorted(neighbours.flatten().to_numpy())
    positions = (coords["x"].to_numpy() + 1j * coords["y"].to_numpy()).astype(
        np.complex64
    )

    start = positions[block_idx]
    edge_offsets = degrees.cumsum() - degrees
    repulsion = Repulsion(mesh, masses, start)
    velocity = np.zeros_like(start)
    # Scale the learning rate per point, since high-degree points would overshoot at a uniform rate.
    learning_rate = 1 / np.maximum(np.add.reduceat(weights, edge_offsets), 1)
    for exaggeration in exaggerations:
        block_positions = positions[block_idx]
        deltas = positions.take(neighbour_idx) - block_positions.repeat(degrees)
        attraction = np.add.reduceat(
            deltas * (weights / (1 + deltas.real**2 + deltas.imag**2)), edge_offsets
        )
        velocity = _MOMENTUM * velocity + learning_rate * (
            attraction + repulsion.at(block_positions) / exaggeration
        )
        positions[block_idx] += velocity
    final_positions = (start + _STEP_FRACTION * (positions[block_idx] - start)).astype(
        complex
    )
    return pa.table(
        {"point": block["point"], "x": final_positions.real, "y": final_positions.imag}
    )


def _sum_by_node(nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.bincount(nodes.ravel(), weights.ravel(), MESH_SIDE**2)
