"""Deficit round-robin scheduling over token queues, resumable at any cycle.

In each cycle every queue in turn adds its quantum to its deficit, sends as many whole tokens as the deficit covers,
and carries over the remainder (Shreedhar and Varghese, 1995). The quanta are the target shares of one window, and an
exhausted queue's share is redistributed among the others. Credit grows linearly until the next queue is exhausted, so
the deficits at the start of any cycle can be computed from the queue lengths alone. This lets tasks follow one global
schedule independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import concat_ranges

# Fixed-point credit units per token. Integer arithmetic keeps all tasks in exact agreement up to 2**46 tokens.
CREDIT_SCALE = 1 << 16


def compute_quanta(weights: np.ndarray, window: int) -> np.ndarray:
    """Divide one window's credit in proportion to ``weights``. Every positive weight gets at least one unit."""
    bounds = np.rint(np.cumsum(weights) / weights.sum() * window * CREDIT_SCALE).astype(
        np.int64
    )
    return np.maximum(np.diff(bounds, prepend=0), weights > 0)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A schedule for queues of the given ``lengths``, with one phase for each successive set of non-empty queues.

    ``first_cycle`` has one entry per phase. ``credit`` (granted before the phase) and ``quantum`` have a row per phase.
    """

    lengths: np.ndarray
    first_cycle: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def plan(
        cls, lengths: Sequence[int], weights: Sequence[float], window: int
    ) -> DeficitRoundRobin:
        """Build the schedule. Zero-weight queues wait until the others are empty, then drain together."""
        lengths = np.array(lengths, np.int64)
        weights = np.array(weights, np.float64)
        phases = []
        cycle = 0
        credit = np.zeros_like(lengths)
        while (non_empty := credit < lengths * CREDIT_SCALE).any():
            quantum = compute_quanta(
                non_empty * (weights if weights[non_empty].any() else lengths), window
            )
            phases.append((cycle, credit, quantum))
            num_cycles = int(
                (
                    -(
                        (credit - lengths * CREDIT_SCALE)[quantum > 0]
                        // quantum[quantum > 0]
                    )
                ).min()
            )
            cycle = cycle + num_cycles
            credit = credit + num_cycles * quantum
        return cls(lengths, *map(np.array, zip(*phases)))

    def sent_before(self, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each of ``cycles``. Unspent credit is its deficit."""
        phases = np.searchsorted(self.first_cycle, cycles, side="right") - 1
        granted = (
            self.credit[phases]
            + (cycles - self.first_cycle[phases])[:, None] * self.quantum[phases]
        )
        return np.minimum(granted // CREDIT_SCALE, self.lengths)

    def cycle_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the cycle in which each queue sends the token at the given index."""
        required_credit = (token_indices + 1) * CREDIT_SCALE
        phases = (self.credit[:, queues] < required_credit).sum(axis=0) - 1
        return (
            self.first_cycle[phases]
            + (required_credit - self.credit[phases, queues] - 1)
            // self.quantum[phases, queues]
        )

    def serve(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the turns that send the token ranges ``[starts, stops)`` of the given queues.

        Returns the range index, offset within the range, token count and output position of each non-empty turn.
        """
        first = self.cycle_of(queues, starts)
        last = self.cycle_of(queues, stops - 1)
        range_idx = np.repeat(np.arange(len(queues)), last - first + 1)
        cycles = concat_ranges(first, last - first + 1)
        queue = queues[range_idx]
        turn = np.arange(len(range_idx))
        before = self.sent_before(cycles)
        after = self.sent_before(cycles + 1)
        begin = np.maximum(before[turn, queue], starts[range_idx])
        end = np.minimum(after[turn, queue], stops[range_idx])
        already_served = np.arange(len(self.lengths)) < queue[:, None]
        position = (
            np.where(already_served, after, before).sum(axis=1)
            + begin
            - before[turn, queue]
        )
        return tuple(
            column[end > begin]
            for column in (range_idx, begin - starts[range_idx], end - begin, position)
        )
