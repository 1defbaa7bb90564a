"""A bounded memory of a function's results."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """`memo[key]` is `make(key)`, computed again only for keys not met for long.

    Entries live in two generations. When the young one is full it becomes the old one, and
    what was old is forgotten; a key found there moves up. Frequent keys therefore stay, at the
    price of a plain dictionary lookup. Keys over `longest` characters are never kept.
    """

    def __init__(self, make: Callable, size: int, longest: int = 64):
        super().__init__()
        self.make, self.size, self.longest = make, size, longest
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value
