"""Counts the terms of many texts at once: packed, sorted and counted as runs in numpy.

A term is a run of ASCII letters, taken in lower case, and of characters beyond
ASCII. Terms of up to 8 bytes become one 64-bit number and those of up to 16 two,
which a radix sort brings together. Longer terms are sorted as bytes, each length
in a bucket of its own. Both sorts are stable: equal terms stay in the order of
their texts, so that one pass over a run also counts the texts it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORD = 8


def _letters() -> np.ndarray:
    """Byte -> its form within a term; 0 for bytes that separate terms."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    lower = np.arange(ord("a"), ord("z") + 1, dtype=np.uint8)
    table[lower] = table[lower - 32] = lower
    return table


_LETTERS = _letters()
#: Number of bytes -> mask that keeps so many at the front of a word.
_FRONT = np.array([(1 << 64) - (1 << 8 * (WORD - n)) for n in range(WORD + 1)], np.uint64)


def radix_order(words: Sequence[np.ndarray]) -> np.ndarray:
    """Stable order of rows by unsigned columns, the most significant first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for digit in word.view(np.uint16).reshape(len(word), -1).T:  # little-endian: lowest digit first
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of each run of equal keys, its length and the number of texts it spans."""
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    text = text[order]
    new[1:] |= text[1:] != text[:-1]
    return order[starts], np.diff(starts, append=len(order)), np.add.reduceat(new, starts, dtype=np.int64)


def term_runs(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Groups, terms, occurrences and numbers of texts, for each group's terms.

    ``groups`` holds a number under 65,536 for each text. Each pair of group and
    term comes once.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = _LETTERS[np.frombuffer(b"\0".join([b"", *texts, bytes(2 * WORD)]), np.uint8)]
    edges = np.flatnonzero((data[1:] != 0) != (data[:-1] != 0)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(ends, starts)
    group = groups.astype(np.uint16)[text]
    # The word that starts at each byte.
    word_at = np.ndarray(len(data) - WORD + 1, ">u8", data, 0, (1,))

    for words in (1, 2):
        here = np.flatnonzero((lengths > WORD * (words - 1)) & (lengths <= WORD * words))
        if len(here):
            size = lengths[here]
            packed = [
                word_at[starts[here] + WORD * i].astype(np.uint64) & _FRONT[np.minimum(size - WORD * i, WORD)]
                for i in range(words)
            ]
            keys = [group[here], *packed]
            first, count, spans = _runs(radix_order(keys), keys, text[here])
            terms = np.stack([p[first] for p in packed], 1).astype(">u8").view(f"S{WORD * words}")[:, 0]
            yield group[here][first], terms.tolist(), count, spans

    for length in np.unique(lengths[lengths > 2 * WORD]):
        here = np.flatnonzero(lengths == length)
        terms = np.lib.stride_tricks.sliding_window_view(data, length)[starts[here]].view(f"S{length}")[:, 0]
        order = np.argsort(terms, kind="stable")
        order = order[np.argsort(group[here][order], kind="stable")]
        first, count, spans = _runs(order, [group[here], terms], text[here])
        yield group[here][first], terms[first].tolist(), count, spans
