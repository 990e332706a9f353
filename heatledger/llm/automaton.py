"""Byte-pair encoding as a walk through a deterministic automaton over tokens.

The automaton starts with one state and a loop for every byte.  The merges are
then applied in order, each as a small *gadget*: the merge ``(a, b) -> ab``
takes the arc ``b`` away from the state reached by ``a`` and adds a state
reached by ``ab``, which has the arcs that the state of ``b`` had at that
moment and can be entered wherever ``a`` could.  After the last merge every
byte string has exactly one path, and the labels on that path are its tokens.

A dense table would need vocabulary x vocabulary cells.  As a new state only
differs from an older one by the arcs removed later, each state stores just its
gadget (the two parents and its age), and an arc is read off the chain of
gadgets once and then kept in a table.
"""

from __future__ import annotations

PREFIX = 4


class MergeAutomaton:
    """Encodes words with the merges it was compiled from.

    ``base`` maps single symbols to ids and ``merges`` lists ``(left, right, id)``
    in order of precedence; symbols and tokens are all ``str`` or all ``bytes``.
    """

    def __init__(self, base: dict, merges: list[tuple], table_rows: int = 1 << 20):
        self.ids = dict(base)
        self.label = {i: symbol for symbol, i in base.items()}
        self.age = dict.fromkeys(self.label, -1)
        self.parents: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for age, (left, right, token) in enumerate(merges):
            self._gadget(age, self.ids[left], self.ids[right], left + right, token)
        #: Longest token by its first symbols; other tokens are no longer than PREFIX.
        self.reach: dict = {}
        for label in self.ids:
            if len(label) > PREFIX:
                self.reach[label[:PREFIX]] = max(len(label), self.reach.get(label[:PREFIX], 0))
        self.table: dict[tuple[int, int], bool] = {}
        self.table_rows = table_rows

    def _gadget(self, age: int, left: int, right: int, label, token: int) -> None:
        self.removed[left, right] = age
        self.parents[token] = (left, right)
        self.age[token] = age
        self.ids[label] = token
        self.label[token] = label

    def arc(self, state: int, token: int) -> bool:
        """Whether the state reached by ``state`` has an arc labelled ``token``."""
        key = state, token
        found = self.table.get(key)
        if found is None:
            if len(self.table) >= self.table_rows:
                self.table.clear()
            found = self.table[key] = self._read_arc(state, token)
        return found

    def _read_arc(self, state: int, token: int) -> bool:
        removed, age = self.removed, self.age
        before = len(age)
        while True:
            if removed.get((state, token), before) < before:
                return False
            if age[state] > age[token]:
                # the state began as a copy of its right parent's, as it was then
                before = age[state]
                state = self.parents[state][1]
            elif age[token] >= 0:
                # the token could be entered where its left parent could; a merge
                # takes the leftmost pair first, so its own age counts here
                before = age[token] + 1
                token = self.parents[token][0]
            else:
                return True

    def encode(self, word) -> list[int]:
        """The labels on the one path that spells ``word``, longest arcs tried first."""
        get, table, reach, end = self.ids.get, self.table, self.reach, len(word)
        path: list[int] = []
        starts: list[int] = []
        dead = set()
        start, stop, state = 0, min(end, reach.get(word[:PREFIX], PREFIX)), None
        while start < end:
            while stop > start:
                token = get(word[start:stop])
                if token is not None and stop not in dead:
                    if state is None:
                        break
                    arc = table.get((state, token))
                    if arc or arc is None and self.arc(state, token):
                        break
                stop -= 1
            else:
                if not path:
                    raise ValueError(f"no path spells {word!r}")
                dead.add(start)
                path.pop()
                start, stop = starts.pop(), start - 1
                state = path[-1] if path else None
                continue
            path.append(token)
            starts.append(start)
            start, state = stop, token
            stop = min(end, start + reach.get(word[start:start + PREFIX], PREFIX))
        return path

    def decode(self, ids: list[int]):
        """The labels of the arcs, in order."""
        label = self.label
        return [label[i] for i in ids]
