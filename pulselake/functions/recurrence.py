"""NumPy implementation of the exponentially weighted mean and variance over one block of a series.

With `a = 2 / (span + 1)`, the recurrence is `mean = (1 - a) * mean + a * x` followed by
`variance = (1 - a) * variance + a * (x - mean)^2`. It is computed in terms of the residual `x - mean`, which stays
exactly zero for a constant series and avoids precision loss when a value repeats.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Keeps the variance positive for any series that has varied, even when the true value underflows a double.
_MIN_VARIANCE = 1e-290


class EwmaState(NamedTuple):
    """The state needed to resume the recurrence on subsequent rows."""

    last_micros: int
    last_value: float
    residual: float
    variance: float
    rows_seen: int


class BlockSummary(NamedTuple):
    """Block statistics that, together with the block's standalone end state, can advance any prior state."""

    rows: int
    first_micros: int
    first_value: float
    residual_sum: float


@dataclass(frozen=True)
class EwmaRecurrence:
    span: int
    idle_micros: float = math.inf

    @property
    def decay(self) -> float:
        return 1 - 2 / (self.span + 1)

    def run(
        self,
        values: np.ndarray,
        micros: np.ndarray,
        offsets: np.ndarray,
        states: Sequence[EwmaState | None] = (),
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the residual, variance and running row count for each row of several concatenated sequences.

        Sequence `k` starts at `offsets[k]` and resumes from `states[k]`. A gap longer than the idle timeout
        resets its state.
        """
        index = np.arange(len(values))
        is_start = np.diff(micros, prepend=micros[0]) > self.idle_micros
        is_start[offsets] = True
        deltas = np.where(is_start, 0.0, np.diff(values, prepend=values[0]))
        prior_variance = np.zeros(len(values))
        prior_row_count = np.zeros_like(index)
        for offset, state in zip(offsets, states):
            if self._continues(state, micros[offset]):
                deltas[offset] = values[offset] - state.last_value + state.residual
                prior_variance[offset], prior_row_count[offset] = (
                    state.variance,
                    state.rows_seen,
                )

        segment_start = np.maximum.accumulate(np.where(is_start, index, 0))
        positions = index - segment_start
        residual = self._decayed_sums(self.decay * deltas, positions)
        terms = (1 - self.decay) * residual**2 + self.decay * prior_variance
        has_varied = (
            np.maximum.accumulate(np.where(terms > 0, index, -1)) >= segment_start
        )
        variance = np.where(
            has_varied,
            np.maximum(self._decayed_sums(terms, positions), _MIN_VARIANCE),
            0.0,
        )
        return residual, variance, prior_row_count[segment_start] + positions + 1

    def advance(
        self, state: EwmaState | None, block: BlockSummary, standalone_state: EwmaState
    ) -> EwmaState:
        """Advance `state` past a block, given `standalone_state`, the block's end state when run with no prior state.

        Earlier rows add `delta * decay^t` to the block's t-th residual; squaring and summing gives the variance.
        """
        if standalone_state.rows_seen < block.rows or not self._continues(
            state, block.first_micros
        ):
            return standalone_state
        delta = block.first_value - state.last_value + state.residual
        block_decay = self.decay**block.rows
        correction = (
            state.variance
            + 2 * (1 - self.decay) * delta * block.residual_sum
            + delta**2 * self.decay * (1 - block_decay)
        )
        variance_floor = (
            _MIN_VARIANCE
            if state.variance or standalone_state.variance or delta
            else 0.0
        )
        return standalone_state._replace(
            residual=standalone_state.residual + block_decay * delta,
            variance=max(
                standalone_state.variance + block_decay * correction, variance_floor
            ),
            rows_seen=state.rows_seen + block.rows,
        )

    def _continues(self, state: EwmaState | None, next_micros: int) -> bool:
        return state is not None and next_micros - state.last_micros <= self.idle_micros

    def _decayed_sums(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute `y[t] = terms[t] + decay * y[t - 1]` with a segmented prefix scan, resetting at position 0."""
        sums = terms.copy()
        stride = 1
        max_position = positions.max()
        while stride <= max_position and (weight := self.decay**stride) > 0:
            np.add(
                sums[stride:],
                weight * sums[:-stride],
                out=sums[stride:],
                where=positions[stride:] >= stride,
            )
            stride *= 2
        return sums
