"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# The only accepting state. It passes the remaining input through with weight 1.
DONE = "done"

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``rule(state, symbol)`` returns the outgoing arcs of any state except ``DONE``."""

    starts: Sequence[Hashable]
    rule: Callable[[Hashable, str], Iterable[Arc]]

    def arcs(self, state: Hashable, symbol: str) -> Iterable[Arc]:
        """Return the outgoing arcs for ``symbol`` from any state, including ``DONE``."""
        return [(symbol, 1.0, DONE)] if state == DONE else self.rule(state, symbol)


def union(*transducers: Transducer) -> Transducer:
    """Return a transducer containing the paths of all the given transducers."""

    def rule(state: tuple, symbol: str) -> Iterator[Arc]:
        index, inner_state = state
        for output, weight, next_state in transducers[index].arcs(inner_state, symbol):
            yield output, weight, DONE if next_state == DONE else (index, next_state)

    return Transducer(
        [
            (index, start)
            for index, transducer in enumerate(transducers)
            for start in transducer.starts
        ],
        rule,
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def rule(state: tuple, symbol: str) -> Iterator[Arc]:
        for intermediate, first_weight, left in first.arcs(state[0], symbol):
            for output, second_weight, right in second.arcs(state[1], intermediate):
                yield output, first_weight * second_weight, (
                    DONE if left == right == DONE else (left, right)
                )

    return Transducer(
        [(left, right) for left in first.starts for right in second.starts], rule
    )


def compile_transducer(transducer: Transducer, alphabet: Sequence[str]) -> Transducer:
    """Return an equivalent transducer with integer ids for reachable states and a precomputed transition table."""
    states = list(transducer.starts)
    state_ids = {DONE: DONE} | {
        state: state_id for state_id, state in enumerate(states)
    }

    def encode_arc(arc: Arc) -> Arc:
        output, weight, next_state = arc
        if next_state not in state_ids:
            state_ids[next_state] = len(states)
            states.append(next_state)
        return output, weight, state_ids[next_state]

    table = []
    while len(table) < len(states):
        state = states[len(table)]
        table.append(
            {
                symbol: tuple(map(encode_arc, transducer.arcs(state, symbol)))
                for symbol in alphabet
            }
        )
    return Transducer(
        range(len(transducer.starts)), lambda state_id, symbol: table[state_id][symbol]
    )


def find_rewrites(
    transducer: Transducer, symbols: Iterable[str]
) -> Iterator[tuple[int, str, float]]:
    """Yield the rewrite position, output symbol and path weight for each accepting path."""
    paths = [(start, None, 1.0) for start in transducer.starts]
    for position, symbol in enumerate(symbols):
        next_paths = []
        for state, rewrite, weight in paths:
            for output, arc_weight, next_state in transducer.rule(state, symbol):
                next_rewrite = rewrite if output == symbol else (position, output)
                if next_state == DONE:
                    yield *next_rewrite, weight * arc_weight
                else:
                    next_paths.append((next_state, next_rewrite, weight * arc_weight))
        paths = next_paths
