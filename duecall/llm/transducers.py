"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply along a path, and the highest-weight path is selected (the Viterbi semiring).
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with an output symbol, a target state and a weight."""

    output: Hashable
    target: Hashable
    weight: float = 1.0


class Transducer:
    """A transducer defined by a start state, a transition function and an acceptance predicate.

    States and arcs are computed lazily and cached.
    """

    def __init__(
        self,
        start: Hashable,
        arcs: Callable[[Hashable, Hashable], Iterable[Arc]],
        accepts: Callable[[Hashable], bool] = lambda state: True,
    ) -> None:
        self.start, self.accepts = start, accepts
        self.arcs = cache(lambda state, symbol: tuple(arcs(state, symbol)))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""
        state_pairs = [(self.start, other.start)]
        state_ids = {state_pairs[0]: 0}

        def arcs(state: int, symbol: Hashable) -> Iterator[Arc]:
            left_state, right_state = state_pairs[state]
            for left_arc in self.arcs(left_state, symbol):
                for right_arc in other.arcs(right_state, left_arc.output):
                    if (pair := (left_arc.target, right_arc.target)) not in state_ids:
                        state_ids[pair] = len(state_pairs)
                        state_pairs.append(pair)
                    yield Arc(
                        right_arc.output,
                        state_ids[pair],
                        left_arc.weight * right_arc.weight,
                    )

        def accepts(state: int) -> bool:
            return self.accepts(state_pairs[state][0]) and other.accepts(
                state_pairs[state][1]
            )

        return Transducer(0, arcs, accepts)

    def best_outputs(self, lattice: Sequence[Mapping[Hashable, float]]) -> list[dict]:
        """Return the best accepting-path weight for each output symbol at each position.

        Each position of ``lattice`` maps candidate input symbols to their weights. A single
        forward-backward pass covers all positions.
        """
        forward = [{self.start: 1.0}]
        for symbol_weights in lattice:
            next_alpha = {}
            for state, _, target, weight in self._steps(forward[-1], symbol_weights):
                next_alpha[target] = max(
                    next_alpha.get(target, 0), forward[-1][state] * weight
                )
            forward.append(next_alpha)
        beta = dict.fromkeys(filter(self.accepts, forward.pop()), 1.0)
        outputs = []
        for symbol_weights, alpha in zip(reversed(lattice), reversed(forward)):
            prev_beta, scores = {}, {}
            for state, output, target, weight in self._steps(alpha, symbol_weights):
                if suffix_weight := weight * beta.get(target, 0):
                    prev_beta[state] = max(prev_beta.get(state, 0), suffix_weight)
                    scores[output] = max(
                        scores.get(output, 0), alpha[state] * suffix_weight
                    )
            beta = prev_beta
            outputs.append(scores)
        return outputs[::-1]

    def _steps(
        self, states: Iterable, symbol_weights: Mapping[Hashable, float]
    ) -> Iterator[tuple]:
        for state in states:
            for symbol, symbol_weight in symbol_weights.items():
                for output, target, weight in self.arcs(state, symbol):
                    yield state, output, target, symbol_weight * weight
