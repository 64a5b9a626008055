"""Deterministic weighted finite-state transducers and their composition.

A weight is a set of factor names representing the product of those factors. Keeping weights
symbolic allows their values to be fitted to data after the transducer is built and run.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

Weight = frozenset[str]
ONE: Weight = frozenset()


class Transducer(NamedTuple):
    """A transducer whose `step` maps (state, input symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str, Weight]]
    final: Callable[[Hashable], Weight] = lambda state: ONE


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def step(state: tuple, symbol: str) -> tuple[tuple, str, Weight]:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight | second_weight

    def final(state: tuple) -> Weight:
        return first.final(state[0]) | second.final(state[1])

    return Transducer((first.start, second.start), step, final)


class ArcTable:
    """Transition table for a transducer's reachable states, with the start state at index 0."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[str]):
        states = [transducer.start]
        self.arcs: list[dict[str, tuple[int, str, Weight]]] = []
        for state in states:
            self.arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = transducer.step(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                self.arcs[-1][symbol] = states.index(next_state), output, weight
        self.finals = [transducer.final(state) for state in states]

    def find(
        self, symbols: Iterable[str], target_output: str
    ) -> list[tuple[int, Weight]]:
        """Return (position, arc weight times final weight) wherever `target_output` is emitted."""
        state, matches = 0, []
        for position, symbol in enumerate(symbols):
            state, output, weight = self.arcs[state][symbol]
            if output == target_output:
                matches.append((position, weight))
        return [(position, weight | self.finals[state]) for position, weight in matches]
