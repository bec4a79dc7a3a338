"""SuperMinHash signatures of many sets at once (Ertl, 2017).

Every element visits the components of its set's signature in a random order of its
own, and at its j-th visit offers the value j plus a random fraction. A component
keeps the least value. Because one element never visits a component twice, the
values of different components are spread more evenly than with independent hashes,
and so estimates vary less. Once every component of a set holds less than j, later
visits can't change anything, and the set is done: large sets after the first visit.
"""

from __future__ import annotations

import numpy as np

from amity.llm.word_arrays import mix


def signatures(owner: np.ndarray, elements: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """A row of ``size`` values for each set; ``elements`` are 64-bit hashes, ``owner`` the set of each.

    The chance that two sets agree in a component is their Jaccard similarity.
    Repeated elements change nothing. A set without elements has the largest value everywhere.
    """
    values = np.full(n_sets * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = np.zeros((0, 0), dtype=np.uint16)
    for visit in range(size):
        random = mix(elements + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        at = visit + (((random & np.uint64(0xFFFFFFFF)) * np.uint64(size - visit)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(elements))
        component = order[rows, at] if visit else at
        np.minimum.at(values, owner * size + component, np.uint64(visit << 32) | (random >> np.uint64(32)))
        open_sets = values.reshape(n_sets, size).max(axis=1) >= np.uint64((visit + 1) << 32)
        left = open_sets[owner]
        if not left.any():
            break
        if not visit:
            order = np.tile(np.arange(size, dtype=np.uint16), (int(left.sum()), 1))
        else:
            order = order[left]
        rows, at, component = rows[: len(order)], at[left], component[left]
        order[rows, at] = order[rows, visit]
        order[rows, visit] = component
        owner, elements = owner[left], elements[left]
    return values.reshape(n_sets, size)
