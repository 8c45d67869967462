"""A cuckoo filter over 64-bit hashes, with numpy batches for every operation.

The table is an array of buckets with four 16-bit tags each; a zero tag is a
free slot.  A hash's tag may lie in either of two buckets, and each bucket can
be computed from the other and the tag, so tags can move and can be deleted.
Membership may be wrongly affirmed (about 8 in 65,536), never wrongly denied.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


def new_table(n_keys: int) -> np.ndarray:
    """An empty table that ``n_keys`` hashes fill to four fifths at most."""
    buckets = 1
    while buckets * SLOTS * 0.8 < n_keys:
        buckets *= 2
    return np.zeros((buckets, SLOTS), dtype=np.uint16)


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table."""
    tags, first = _places(table, hashes)
    return ((table[first] == tags[:, None]) | (table[_other(table, first, tags)] == tags[:, None])).any(axis=1)


def insert(table: np.ndarray, hashes: np.ndarray) -> bool:
    """Add distinct hashes in place; False if the table is too full for them."""
    tags, at = _places(table, hashes)
    for kick in range(MAX_KICKS):
        for _ in range(2):
            for slot in range(SLOTS):
                free = np.flatnonzero(table[at, slot] == 0)
                _, one = np.unique(at[free], return_index=True)  # one tag for each free slot
                placed = free[one]
                table[at[placed], slot] = tags[placed]
                tags, at = np.delete(tags, placed), np.delete(at, placed)
            at = _other(table, at, tags)
        if not len(tags):
            return True
        # swap with a tag of the full bucket, which then tries its other bucket
        _, one = np.unique(at, return_index=True)
        slot = kick % SLOTS
        moved = table[at[one], slot].copy()
        table[at[one], slot] = tags[one]
        tags[one] = moved
        at[one] = _other(table, at[one], moved)
    return False


def delete(table: np.ndarray, hashes: np.ndarray) -> None:
    """Remove hashes that were inserted before, one tag for each."""
    tags, at = _places(table, hashes)
    for _ in range(2):
        for slot in range(SLOTS):
            same = np.flatnonzero(table[at, slot] == tags)
            _, one = np.unique(at[same], return_index=True)
            gone = same[one]
            table[at[gone], slot] = 0
            tags, at = np.delete(tags, gone), np.delete(at, gone)
        at = _other(table, at, tags)


def _places(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.asarray(hashes).astype(np.int64).view(np.uint64)
    tags = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
    return tags, (keys & np.uint64(len(table) - 1)).astype(np.int64)


def _other(table: np.ndarray, at: np.ndarray, tags: np.ndarray) -> np.ndarray:
    return at ^ (tags.astype(np.int64) * 0x5BD1E995 & len(table) - 1)
