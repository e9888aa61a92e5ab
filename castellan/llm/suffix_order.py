"""Sorting suffixes with a difference cover, one block of text at a time.

A suffix is placed by its first eight bytes. Suffixes that tie there are not compared
any further byte by byte: a sample of positions is ranked beforehand, chosen so that
for any two positions the same small step leads from both into the sample, and the
ranks found there decide.
"""

from __future__ import annotations

import numpy as np

#: Any two numbers have a step below PERIOD that brings both, modulo PERIOD, into COVER.
PERIOD = 7
COVER = (0, 1, 3)
STEP = [
    [next(d for d in range(PERIOD) if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(COVER)) for b in range(PERIOD)]
    for a in range(PERIOD)
]
WORD = 8


def words_of(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(depth + 2 * WORD, np.uint8)])
    return np.ndarray(len(padded) - WORD + 1, ">u8", padded, strides=(1,)).astype(np.uint64)


def run_starts(changes: np.ndarray) -> np.ndarray:
    """Where the run of equal elements that each element lies in begins."""
    at = np.arange(len(changes) + 1)
    return np.maximum.accumulate(np.where(np.r_[True, changes], at, 0))


def cover_ranks(words: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Ranks of the sampled positions by the ``depth`` bytes from there on; zero elsewhere."""
    order = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    tied = np.zeros(len(order), np.int64)
    ranks = np.zeros(size, np.int64)
    for at in range(0, depth, WORD):
        key = words[np.minimum(order + at, len(words) - 1)]
        inner = np.lexsort((key, tied))
        order, tied, key = order[inner], tied[inner], key[inner]
        apart = tied[1:] != tied[:-1]
        finer = run_starts(apart | (key[1:] != key[:-1]))
        tied = tied + finer - run_starts(apart)
        ranks[order] = tied
        same = finer[1:] == finer[:-1]
        still = np.r_[False, same] | np.r_[same, False]
        order, tied = order[still], tied[still]
        if not len(order):
            break
    return ranks


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Number the distinct strings of ``length`` bytes that begin at ``starts``.

    Equal strings get equal numbers. ``starts`` ascend and all strings lie in ``text``.
    """
    words = words_of(text, length)
    size = len(text) + PERIOD
    ranks = cover_ranks(words, size, length)
    heads = np.unique(words[starts], return_inverse=True)[1]
    residues = [np.flatnonzero(starts % PERIOD == r) for r in range(PERIOD)]
    place = np.zeros(len(starts), np.int64)
    for r, mine in enumerate(residues):
        for s, others in enumerate(residues):
            step = STEP[r][s]
            keys, among = (heads[who] * size + ranks[starts[who] + step] for who in (mine, others))
            place[mine] += np.searchsorted(np.sort(among), keys)
    order = np.argsort(place, kind="stable")
    left, right = starts[order[:-1]], starts[order[1:]]
    differs = np.zeros(len(left), bool)
    for at in [*range(0, length - WORD, WORD), length - WORD]:
        differs |= words[left + at] != words[right + at]
    numbers = np.empty(len(starts), np.int64)
    numbers[order] = np.cumsum(np.r_[0, differs])
    return numbers
