"""Weighted finite-state transducers over words, and their composition.

A transducer moves between states as it reads signs, and may write a sign with
a weight for each one that it reads. Composed transducers run as one: what the
first writes, the second reads. Machines that watch the same signs side by side
are joined into one whose states are the combinations of theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Lexicon:
    """Transducer from words to marks: a stem's mark and weight, if one of the ``endings`` follows the stem.

    The longest stem counts. Without endings anything may follow. Words that
    match no stem are passed over.
    """

    stems: dict[str, tuple[str, float]]
    endings: frozenset[str] | None = None
    shortest: int = 1

    def __call__(self, word: str) -> tuple[str, float] | None:
        for end in range(len(word), self.shortest - 1, -1):
            found = self.stems.get(word[:end])
            if found and (self.endings is None or word[end:] in self.endings):
                return found
        return None


def either(*parts: Callable[[str], tuple[str, float] | None]) -> Callable[[str], tuple[str, float] | None]:
    """The union of transducers on words: what the first of ``parts`` that accepts a word writes."""
    return lambda word: next((found for part in parts if (found := part(word))), None)


@dataclass(frozen=True)
class Machine:
    """States and the arcs between them; signs without an arc keep the state."""

    start: str
    arcs: dict[tuple[str, str], str]

    @property
    def states(self) -> list[str]:
        """All states, the start first."""
        return list(dict.fromkeys([self.start, *(state for state, _ in self.arcs), *self.arcs.values()]))


def joined(*machines: Machine) -> Machine:
    """One machine that does what all ``machines`` do side by side; its states are named ``a+b``."""
    signs = sorted({sign for machine in machines for _, sign in machine.arcs})
    arcs = {}
    for states in product(*(machine.states for machine in machines)):
        for sign in signs:
            after = [machine.arcs.get((state, sign), state) for machine, state in zip(machines, states, strict=True)]
            if after != list(states):
                arcs["+".join(states), sign] = "+".join(after)
    return Machine("+".join(machine.start for machine in machines), arcs)


class Composed:
    """A word transducer followed by a machine that reads its marks.

    ``run`` reads words and gives, for each that has a mark, the state it was
    met in, the mark and its weight. What was found for a word is kept for its
    next occurrence, up to ``kept`` words.
    """

    def __init__(self, words: Callable[[str], tuple[str, float] | None], machine: Machine, kept: int = 200_000) -> None:
        self.words, self.kept = words, kept
        self.numbers = {state: n for n, state in enumerate(machine.states)}
        self.arcs = {(self.numbers[state], sign): self.numbers[after] for (state, sign), after in machine.arcs.items()}
        self.known: dict[str, tuple[str, float] | None] = {}

    def run(self, words: Iterable[str]) -> Iterator[tuple[int, str, float]]:
        state, known = 0, self.known
        for word in words:
            if word in known:
                found = known[word]
            else:
                if len(known) >= self.kept:
                    known.clear()
                found = known[word] = self.words(word)
            if found:
                yield state, *found
                state = self.arcs.get((state, found[0]), state)
