"""A bounded memory of results for short strings."""

from __future__ import annotations

from collections.abc import Callable


class Memory(dict):
    """``memory[key]`` is ``make(key)``, remembered for short keys.  When ``limit``
    keys are held, those that have not been used since the last time go."""

    def __init__(self, make: Callable, limit: int = 200_000, longest: int = 32):
        super().__init__()
        self.make, self.limit, self.longest, self.old = make, limit, longest, {}

    def __missing__(self, key: str):
        found = self.old.get(key)
        if found is None:
            found = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[key] = found
        return found
