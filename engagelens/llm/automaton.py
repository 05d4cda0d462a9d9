"""A generalised suffix automaton over sequences of numbers.

It holds every run of consecutive numbers of every item, each set of runs that end at
the same places as one state. Reading a sequence number by number, it knows at each
step the longest run of some item that ends there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Finds windows of ``size`` numbers of the items; a shorter item is one window."""

    def __init__(self, items: Iterable[tuple[int, list[int]]], size: int) -> None:
        self.size = size
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, numbers) for name, numbers in items if numbers]
        for _, numbers in items:
            last = 0
            for number in numbers:
                last = self._append(last, number)
        #: Items whose window of full size ends a run of the state.
        self.full: dict[int, set[int]] = {}
        own: dict[int, set[tuple[int, int]]] = {}
        for name, numbers in items:
            state = 0
            for at, number in enumerate(numbers, 1):
                state = self.next[state][number]
                if at >= size:
                    self.full.setdefault(self._widest(state), set()).add(name)
            if len(numbers) < size:
                own.setdefault(state, set()).add((len(numbers), name))
        #: Short items (length, name) that end every long enough run of the state.
        self.short: dict[int, set[tuple[int, int]]] = {}
        if own:
            for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
                found = own.get(state, set()) | self.short.get(self.link[state], set())
                if found:
                    self.short[state] = found

    def _append(self, last: int, number: int) -> int:
        """Extend the item that ends in state ``last``; the state of the longer run."""
        known = self.next[last].get(number)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, number, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and number not in self.next[at]:
            self.next[at][number] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][number]
            if self.length[known] > self.length[at] + 1:
                known = self._split(at, number, known)
            self.link[new] = known
        return new

    def _split(self, at: int, number: int, known: int) -> int:
        """Give the runs of ``known`` up to those through ``at`` a state of their own."""
        new = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = new
        while at >= 0 and self.next[at].get(number) == known:
            self.next[at][number] = new
            at = self.link[at]
        return new

    def _state(self, steps: dict[int, int], length: int, link: int) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _widest(self, state: int) -> int:
        """The state that holds the last ``size`` numbers of the runs of ``state``."""
        while self.length[self.link[state]] >= self.size:
            state = self.link[state]
        return state

    def matches(self, numbers: Iterable[int]) -> Iterator[tuple[int, int, set[int]]]:
        """Start, end and items of matches in ``numbers``, which together cover all windows."""
        state = matched = 0
        for end, number in enumerate(numbers, 1):
            while state and number not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(number)
            if following is None:
                continue
            state = following
            matched += 1
            if matched >= self.size:
                yield end - matched, end, self.full[self._widest(state)]
            for length, name in self.short.get(state, ()):
                if length <= matched:
                    yield end - length, end, {name}
