"""A bounded memory of computed values for a Python worker."""

from __future__ import annotations

from collections.abc import Callable


class Memory(dict):
    """``memory[key]`` is ``make(key)``, computed anew only for keys not seen lately.

    Keys live in two generations of up to ``size`` each.  When the younger is
    full it becomes the older one, whose keys are forgotten unless used again.
    """

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value
