"""Merge sorted runs of byte strings without comparing prefixes twice.

Runs are front-coded: a string is stored as the number of bytes it shares with the one before it,
and the rest. The loser tree that merges them keeps, for each waiting string, how many bytes it
shares with the last string put out. Of two strings the one that shares more comes first; only on
a tie are bytes compared, and only those behind the shared ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_prefixes(strings: list[bytes], width: int) -> np.ndarray:
    """Bytes that each string shares with the one before it. None is longer than ``width``."""
    if not strings:
        return np.zeros(0, np.int64)
    table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    shared = np.zeros(len(strings), np.int64)
    differ = table[1:] != table[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared[1:] = np.minimum(first, np.minimum(lengths[1:], lengths[:-1]))
    return shared


def front_coded(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Shared bytes, lengths and remaining bytes of sorted strings."""
    shared = shared_prefixes(strings, width)
    return shared, np.fromiter(map(len, strings), np.int64, len(strings)), b"".join(s[n:] for s, n in zip(strings, shared.tolist()))


def decoded(shared: np.ndarray, lengths: np.ndarray, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """Each string of a front-coded run with the bytes it shares with the one before."""
    at, last = 0, b""
    for same, length in zip(shared.tolist(), lengths.tolist()):
        last = last[:same] + rest[at:at + length - same]
        at += length - same
        yield same, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """The runs in one order: for each string its run, and the bytes it shares with the string before."""
    count = len(runs)
    strings: list[bytes | None] = [None] * count
    shares = [0] * count

    def advance(run: int) -> None:
        shares[run], strings[run] = next(runs[run], (-1, None))

    def winner(a: int, b: int) -> tuple[int, int]:
        """The run whose string comes first, and the other, which then knows what it shares with it."""
        n, m = shares[a], shares[b]
        if n != m:
            return (a, b) if n > m else (b, a)
        x, y = strings[a], strings[b]
        if x is None:
            return a, b
        if x == y:
            shares[b] = len(x)
            return a, b
        end = min(len(x), len(y))
        while n < end and x[n] == y[n]:
            n += 1
        first, second = (a, b) if n == len(x) or (n < len(y) and x[n] < y[n]) else (b, a)
        shares[second] = n
        return first, second

    for run in range(count):
        advance(run)
        shares[run] = 0 if strings[run] is not None else -1
    # Losers wait in the inner nodes 1 to count - 1; leaf ``count + run`` belongs to a run.
    losers, playing = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        playing[node], losers[node] = winner(playing[2 * node], playing[2 * node + 1])
    best = playing[1]
    while strings[best] is not None:
        yield best, shares[best]
        advance(best)
        node = (count + best) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2
