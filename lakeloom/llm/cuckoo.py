"""Cuckoo filters: small approximate sets of digests that support deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULLEST = 0.85
ROUNDS = 500
LEAST_BUCKETS = 256


def _places(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and bucket number, before it is cut to a table's size, of each digest."""
    return (1 + digests[:, 1] % np.uint64(65535)).astype(np.uint16), digests[:, 0].copy()


def _other(table: np.ndarray, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The second bucket of each fingerprint; applied twice it gives the first one again."""
    spread = mark.astype(np.uint64) * np.uint64(0x5BD1E995) >> np.uint64(3)
    return (bucket ^ spread) & np.uint64(len(table) - 1)


def _settled(table: np.ndarray, mark: np.ndarray, bucket: np.ndarray) -> bool:
    """Put all fingerprints into ``table``, moving others to their second bucket; False if some find no place."""
    for turn in range(ROUNDS):
        if len(mark) == 0:
            return True
        order = np.argsort(bucket, kind="stable")
        mark, bucket = mark[order], bucket[order]
        place = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        # free slots first; of the taken ones another one each turn
        choice = np.argsort((table[bucket] != 0) * SLOTS + (np.arange(SLOTS) + turn) % SLOTS, axis=1)
        now = place < SLOTS
        slot = choice[now, place[now]]
        out = table[bucket[now], slot]
        table[bucket[now], slot] = mark[now]
        left = np.r_[out[out != 0], mark[~now]]
        bucket = _other(table, left, np.r_[bucket[now][out != 0], bucket[~now]])
        mark = left
    return len(mark) == 0


class CuckooFilter:
    """A set of 128-bit digests (rows of two ``uint64``), two bytes for each.

    ``contains`` is True for every member, and for others with a chance of about
    one in 8,000 for each table.  A full filter goes on in a further, larger table.
    Each member must be added once and may be removed once.
    """

    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def stored(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def contains(self, digests: np.ndarray) -> np.ndarray:
        mark, start = _places(digests)
        found = np.zeros(len(digests), bool)
        for table in self.tables:
            bucket = start & np.uint64(len(table) - 1)
            found |= (table[bucket] == mark[:, None]).any(axis=1)
            found |= (table[_other(table, mark, bucket)] == mark[:, None]).any(axis=1)
        return found

    def add(self, digests: np.ndarray) -> None:
        if len(digests) == 0:
            return
        mark, start = _places(digests)
        if self.tables:
            last = self.tables[-1].copy()
            room = np.count_nonzero(last) + len(mark) <= FULLEST * last.size
            if room and _settled(last, mark, start & np.uint64(len(last) - 1)):
                self.tables[-1] = last
                return
        buckets = max([LEAST_BUCKETS, *(2 * len(t) for t in self.tables)])
        while True:
            table = np.zeros((buckets, SLOTS), np.uint16)
            if len(mark) <= FULLEST * table.size and _settled(table, mark, start & np.uint64(buckets - 1)):
                self.tables.append(table)
                return
            buckets *= 2

    def remove(self, digests: np.ndarray) -> None:
        for mark, start in zip(*_places(digests)):
            for table in self.tables:
                bucket = start & np.uint64(len(table) - 1)
                rows = np.array([bucket, _other(table, np.array([mark]), bucket)[0]])
                hit = np.argwhere(table[rows] == mark)
                if len(hit):
                    table[rows[hit[0, 0]], hit[0, 1]] = 0
                    break
