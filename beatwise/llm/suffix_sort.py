"""External induced sorting of the suffixes of a text, with common prefixes.

Only the suffixes at local minima of the text are compared directly.  All others follow from
them: a suffix's place is given by its first byte and the place of the suffix behind it.  Two scans
make use of this, upwards for suffixes that are larger than their successor and downwards for the
smaller ones.  A scan takes suffixes from a priority queue in order and puts their predecessors
back into it, each with the length of its common prefix with the one before.

The queue has a lane per first byte, in which suffixes are already in order.  Lanes go to disk
when they outgrow their share of memory, so that a text needs two bytes of memory per byte.
Prefixes count up to ``depth`` bytes; suffixes that agree so far are in any order.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Iterator

import numpy as np

#: Suffixes that a queue keeps in memory, and the most that it hands out at once.
HELD, CHUNK = 4_000_000, 1_000_000


def pack(at: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Suffixes as numbers: the start, and in the last byte the common prefix with the one before."""
    return (at.astype(np.int64) << 8) | common


class SuffixQueue:
    """Lanes of suffixes by first byte; each is first in, first out."""

    def __init__(self, held: int = HELD):
        self.lanes: list[deque[np.ndarray | tuple[int, int]]] = [deque() for _ in range(256)]
        self.held, self.free, self.file = held, held, None

    def push(self, byte: int, suffixes: np.ndarray) -> None:
        if len(suffixes) <= self.free:
            self.free -= len(suffixes)
            self.lanes[byte].append(suffixes)
            return
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for i in range(0, len(suffixes), CHUNK):
            self.lanes[byte].append((self.file.tell(), len(suffixes[i : i + CHUNK])))
            self.file.write(suffixes[i : i + CHUNK].tobytes())

    def _load(self, part: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(part, tuple):
            self.file.seek(part[0])
            return np.frombuffer(self.file.read(8 * part[1]), np.int64)
        self.free += len(part)
        return part

    def take(self, byte: int) -> Iterator[np.ndarray]:
        """Suffixes of a lane from the front, with those that arrive meanwhile."""
        lane = self.lanes[byte]
        while lane:
            parts = [self._load(lane.popleft())]
            size = len(parts[0])
            while lane and size < CHUNK:
                parts.append(self._load(lane.popleft()))
                size += len(parts[-1])
            yield np.concatenate(parts)

    def take_back(self, byte: int) -> Iterator[np.ndarray]:
        """Suffixes of a lane from the end."""
        lane = self.lanes[byte]
        while lane:
            yield self._load(lane.pop())[::-1]


def falling_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the one behind it; the end of the text is smallest."""
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    falls = np.append(text[change[:-1]] > text[change[:-1] + 1], True)
    return np.repeat(falls, np.diff(change, prepend=-1))


def _common_bytes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Leading bytes that 64-bit words share."""
    differ = (x ^ y).astype("<u8").view(np.uint8).reshape(-1, 8)[:, ::-1] != 0
    return np.where(differ.any(1), differ.argmax(1), 8)


def sort_minima(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order and their common prefixes; those equal so far are compared eight bytes further on."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
    at, common = at.copy(), np.full(len(at), depth, np.int64)
    if not len(at):
        return at, common.astype(np.uint8)
    common[0] = 0
    open_, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for deep in range(0, depth, 8):
        word = words[at[open_] + deep].astype(np.uint64)
        order = np.lexsort((word, group))
        at[open_], word, group = at[open_][order], word[order], group[order]
        same = np.append(False, group[1:] == group[:-1])
        split = same & np.append(False, word[1:] != word[:-1])
        places = np.flatnonzero(split)
        common[open_[places]] = deep + _common_bytes(word[places], word[places - 1])
        group = (~same | split).cumsum()
        left = np.bincount(group)[group] > 1
        open_, group = open_[left], group[left]
        if not len(open_):
            break
    return at, np.minimum(common, depth).astype(np.uint8)


def _moved(suffixes: np.ndarray, first: int) -> np.ndarray:
    """The same suffixes, each with the common prefix of the one before."""
    return pack(suffixes >> 8, np.append(first, suffixes[:-1] & 255))


class _Scan:
    """One scan: takes suffixes in order, and queues their predecessors of one type."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queue: SuffixQueue, depth: int):
        self.text, self.wanted, self.queue, self.depth = text, wanted, queue, depth
        self.low = np.zeros(256, np.uint8)  # least common prefix since the last suffix that went to each lane
        self.last = -1

    def joined(self, at: int) -> int:
        """Common prefix of a suffix with the last one of the same first byte."""
        if self.last < 0:
            return 0
        x, y = self.text[self.last : self.last + self.depth], self.text[at : at + self.depth]
        size = min(len(x), len(y))
        differ = np.flatnonzero(x[:size] != y[:size])
        return int(differ[0]) if len(differ) else size

    def pass_on(self, suffixes: np.ndarray) -> None:
        """Queue the predecessors of suffixes that were taken one after another."""
        at, common = (suffixes >> 8) - 1, suffixes.astype(np.uint8)
        self.last = int(at[-1]) + 1
        places = np.flatnonzero(at >= 0)
        places = places[self.wanted[at[places]]]
        lanes = self.text[at[places]]
        order = np.argsort(lanes, kind="stable")
        places, lanes = places[order], lanes[order]
        cuts = np.flatnonzero(np.diff(lanes, prepend=-1)) if len(lanes) else []
        ends = [*cuts[1:], len(lanes)]
        rest = np.minimum(self.low, common.min())
        for start, end in zip(cuts, ends):
            lane, members = int(lanes[start]), places[start:end]
            least = np.minimum.reduceat(common, np.append(0, members[:-1] + 1))
            least[-1] = common[(members[-2] + 1 if len(members) > 1 else 0) : members[-1] + 1].min()
            least[0] = min(least[0], self.low[lane])
            self.queue.push(lane, pack(at[members], np.minimum(least, self.depth - 1) + 1))
            rest[lane] = common[members[-1] + 1 :].min(initial=self.depth)
        self.low = rest

    def new_lane(self) -> None:
        self.low[:] = 0
        self.last = -1


def sorted_suffixes(text: np.ndarray, depth: int, held: int = HELD) -> Iterator[np.ndarray]:
    """All suffixes in order, each with its common prefix with the one before.

    There is one array per first byte, and the largest first byte comes first.
    """
    falls = falling_types(text)
    minima = np.flatnonzero(~falls[1:] & falls[:-1]) + 1
    minima, shared = sort_minima(text, minima, depth)
    starts = np.searchsorted(text[minima], np.arange(257))
    queue, falling = SuffixQueue(held), SuffixQueue(held)
    if len(text):
        queue.push(int(text[-1]), np.array([(len(text) - 1) << 8]))

    scan = _Scan(text, falls, queue, depth)
    for byte in range(256):
        scan.new_lane()
        for suffixes in queue.take(byte):
            if scan.last < 0:
                suffixes[0] &= ~255
            falling.push(byte, suffixes)
            scan.pass_on(suffixes)
        for i in range(starts[byte], starts[byte + 1], CHUNK):
            end = min(i + CHUNK, starts[byte + 1])
            part = pack(minima[i:end], shared[i:end])
            if i == starts[byte]:
                part[:1] = pack(minima[i : i + 1], scan.joined(int(minima[i])))
            scan.pass_on(part)

    scan = _Scan(text, ~falls, queue, depth)
    for byte in range(255, -1, -1):
        scan.new_lane()
        down = []
        for suffixes in queue.take(byte):
            if scan.last < 0:
                suffixes[0] &= ~255
            down.append(suffixes)
            scan.pass_on(suffixes)
        after = None
        for suffixes in falling.take_back(byte):
            # Seen from above, a suffix shares its prefix with the one that came before it here.
            first = scan.joined(int(suffixes[0] >> 8)) if after is None else after
            after = int(suffixes[-1] & 255)
            suffixes = _moved(suffixes, first)
            down.append(suffixes)
            scan.pass_on(suffixes)
        if down:
            yield _moved(np.concatenate(down)[::-1], 0)
