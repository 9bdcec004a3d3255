"""Simple-8b coding: integers packed into 64-bit words, as many per word as their size allows.

The top four bits of a word select how many values it holds and how wide they
are. Selector 0 is the escape for values of more than 60 bits: the value stands
whole in the next word. Lists are coded in blocks that start on a word of their
own, so blocks are packed, found and decoded independently of each other.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024


def block_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut lists into blocks of BLOCK values: the bounds of all blocks, and the first block of each list."""
    blocks = -(-np.diff(bounds) // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    number = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
    return np.append(np.repeat(bounds[:-1], blocks) + number * BLOCK, bounds[-1]), first


def _selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each value, the selector of a word that starts with it; values after the end of a block need no bits."""
    size = np.diff(bounds)
    width = int(size.max(initial=0)) + int(COUNTS.max())
    cell = np.arange(len(values)) + np.repeat(np.arange(len(size)) * width - bounds[:-1], size)
    bits = np.frexp(values.astype(np.float64))[1]  # at most one too many, for values of over 53 bits
    widest = np.zeros(len(size) * width, np.uint8)
    widest[cell] = np.where(bits > 60, 64, bits)
    selector, reach = np.zeros(widest.shape, np.uint8), 1
    for s in range(15, 0, -1):  # widest: bits of the widest of the next `reach` values
        while reach < COUNTS[s]:
            step = min(reach, COUNTS[s] - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        np.copyto(selector, s, where=widest <= WIDTHS[s])
    return selector[cell]


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the blocks of `values` between `bounds`; returns the words and the first word of each block.

    Blocks must not be empty. The second array has one entry more than there are blocks.
    """
    values = values.astype(np.uint64)
    end = np.repeat(bounds[1:], np.diff(bounds))
    selector = _selectors(values, bounds)
    # every block takes its next word in the same step
    at, block, places, owners = bounds[:-1].copy(), np.arange(len(bounds) - 1), [], []
    while len(at):
        places.append(at)
        owners.append(block)
        at = at + COUNTS[selector[at]]
        go = at < bounds[1:][block]
        at, block = at[go], block[go]
    if not places:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    place, owner = np.concatenate(places), np.concatenate(owners)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    chosen = selector[place]
    size = 1 + (chosen == 0)
    word_at = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for s in np.unique(chosen).tolist():
        own = np.flatnonzero(chosen == s)
        if s == 0:
            words[word_at[own] + 1] = values[place[own]]
            continue
        word = np.full(len(own), s << 60, np.uint64)
        for i in range(COUNTS[s] if WIDTHS[s] else 0):
            source = place[own] + i
            inside = source < end[place[own]]
            word[inside] |= values[source[inside]] << np.uint64(i * WIDTHS[s])
        words[word_at[own]] = word
    first = np.searchsorted(owner, np.arange(len(bounds)))
    return words, np.append(word_at, len(words))[first]


def unpack(words: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode blocks of `counts` values whose first words are `first` (one entry more than there are blocks)."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    number = np.arange(len(words))
    zero = selector == 0
    since = number - np.maximum.accumulate(np.where(zero & ~np.concatenate([[False], zero[:-1]]), number, 0))
    escape = zero & (since % 2 == 0)  # in a row of words without selector, every other one is a whole value
    whole = np.concatenate([[False], escape[:-1]])
    length = np.where(escape, 0, np.where(whole, 1, COUNTS[selector]))
    block = np.repeat(np.arange(len(counts)), np.diff(first))
    offset = np.cumsum(length) - length
    offset = offset - offset[first[:-1]][block] if len(words) else offset
    used = np.clip(counts[block] - offset, 0, length)
    target = (np.cumsum(counts) - counts)[block] + offset
    out = np.zeros(int(counts.sum()), np.uint64)
    out[target[whole]] = words[whole]
    for s in np.unique(selector[~whole & ~escape]).tolist():
        own = np.flatnonzero((selector == s) & ~whole & ~escape)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(COUNTS[s] if WIDTHS[s] else 0):
            inside = own[used[own] > i]
            out[target[inside] + i] = (words[inside] >> np.uint64(i * WIDTHS[s])) & mask
    return out
