"""An Aho-Corasick automaton whose transitions are built when first needed."""

from __future__ import annotations

CACHED_STEPS = 400_000


class Automaton(dict):
    """`automaton[state + char]` is the next state and the values of all pieces that end there.

    A state is the longest end of the text read so far that begins some piece; the first is the
    empty string. The pieces come longest first. Natural text uses few of the possible steps, so
    most are a dictionary lookup.
    """

    def __init__(self, pieces: dict[str, tuple]):
        super().__init__()
        self.pieces = pieces
        self.beginnings = {piece[:i] for piece in pieces for i in range(len(piece) + 1)} | {""}

    def __missing__(self, text: str) -> tuple[str, tuple]:
        state = text
        while state not in self.beginnings:
            state = state[1:]
        ends = (state[i:] for i in range(len(state)))
        step = state, tuple([self.pieces[end] for end in ends if end in self.pieces])
        if len(self) >= CACHED_STEPS:
            self.clear()
        self[text] = step
        return step
