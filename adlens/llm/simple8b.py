"""Simple-8b coding of ids: as many as fit share a 64-bit word.

The top four bits of a word select how many ids it holds and their width. Ids are
coded in blocks of ``BLOCK``; each block starts a new word, and the offsets of the
blocks let a reader decode any of them, or all at once. An id of more than 60 bits
is escaped: selector 15 says that the next word holds it whole.

After Anh and Moffat, "Index compression using 64-bit words" (2010).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Ids in a word, by selector; each has 60 // count bits. The last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
ESCAPE = 15


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the index of the first word of each block."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:n] = ids
    values = np.zeros((blocks, BLOCK + 60), np.uint64)  # zeros behind a block fill its last word
    values[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    # A float's exponent is the bit length; rounding may add a bit to ids over 53 bits, which costs room alone.
    exponents = values.astype(np.float64).view(np.int64) >> 52
    widths = np.maximum(exponents - 1022, 0).astype(np.uint8)
    # The widest of the next ids at each place, for ever more of them; the longest run that fits wins.
    choice = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    widest = widths[:, :BLOCK].copy()
    done = 1
    for selector in range(13, -1, -1):
        count = int(COUNTS[selector])
        for k in range(done, count):
            np.maximum(widest, widths[:, k:k + BLOCK], out=widest)
        done = count
        fits = widest <= 60 // count
        if not fits.any():
            break
        np.putmask(choice, fits, np.uint8(selector))
    # All blocks advance together, a word at a time.
    starts = np.zeros(choice.size, bool)
    choices = choice.ravel()
    place = np.arange(blocks) * BLOCK
    ends = place + BLOCK
    while len(place):
        starts[place] = True
        place = place + COUNTS[choices[place]]
        live = place < ends
        place, ends = place[live], ends[live]
    at = np.flatnonzero(starts)
    selector = choices[at]
    sizes = 1 + (selector == ESCAPE)
    first = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    words[first] = selector.astype(np.uint64) << np.uint64(60)
    flat = values.ravel()
    source = at + at // BLOCK * 60
    for s in np.unique(selector):
        these = np.flatnonzero(selector == s)
        if s == ESCAPE:
            words[first[these] + 1] = flat[source[these]]
            continue
        packed, places = words[first[these]], source[these]
        for k in range(COUNTS[s]):
            packed |= flat[places + k] << np.uint64(k * (60 // int(COUNTS[s])))
        words[first[these]] = packed
    return words, first[np.searchsorted(at, np.arange(blocks) * BLOCK)]


def decode(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids behind ``encode``'s words and block offsets."""
    out = np.zeros(len(blocks) * BLOCK + 60, np.uint64)
    if not n:
        return out[:0]
    selector = (words >> np.uint64(60)).astype(np.int64)
    head = np.ones(len(words), bool)
    if (selector == ESCAPE).any():
        # The word behind an escape is an id; of several such in a row every second one is.
        maybe = selector == ESCAPE
        for k in np.flatnonzero(maybe).tolist():
            if head[k]:
                head[k + 1] = False
    places = np.flatnonzero(head)
    selector = selector[places]
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.searchsorted(blocks, places, "right") - 1
    at = block * BLOCK + before - before[np.searchsorted(places, blocks)][block]
    # The padding behind each block's last id is overwritten by the next block, so blocks go in order.
    for s in np.unique(selector):
        these = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[at[these]] = words[places[these] + 1]
            continue
        width = 60 // int(COUNTS[s])
        mask = np.uint64((1 << width) - 1)
        end = (block[these] + 1) * BLOCK
        for k in range(COUNTS[s]):
            place = at[these] + k
            inside = place < end
            out[place[inside]] = (words[places[these[inside]]] >> np.uint64(k * width)) & mask
    return out[:n]
