"""Short licence notices in documents, also where they are misspelt.

Texts are reduced to lower-case words. A notice given in full is found by plain
search. For misspelt ones, a notice that may hold k edits is cut into k + 1
pieces: by the pigeonhole principle one of them is free of edits, so every
place of an exact piece is a candidate, and the ``regex`` library's
bounded-error matching confirms the words around it. Two letters that changed
places, as in "lisence", are allowed in every notice.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column

from loanroll.llm.text_udf import score_texts

#: Notices and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, not among the base labels.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
}
#: One edit is allowed for each of so many letters.
LETTERS_PER_EDIT = 10
#: A notice's leading words shorter than this, such as "mit", must match exactly.
SHORT_WORD = 4

_WORDS = bytes(
    c if c >= 128 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256)
)

SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64())])
FIELDS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(SPAN),
}


class _Fuzzy:
    """Seeds and a bounded-error pattern for one notice."""

    def __init__(self, phrase: str, label: str):
        words = phrase.split()
        exact = 0
        while len(words[exact]) < SHORT_WORD:
            exact += 1
        head, tail = " ".join(["", *words[:exact], ""]).encode(), " ".join(words[exact:]).encode()
        self.label, self.length = label, len(phrase)
        self.edits = max(1, len(tail) // LETTERS_PER_EDIT)
        # Words that must match exactly are a seed by themselves; two exchanged letters may spoil two pieces.
        size = -(-len(tail) // (max(2, self.edits) + 1))
        self.seeds = [(0, head)] if exact else [(len(head) + at, tail[at : at + size]) for at in range(0, len(tail), size)]
        self.reach = len(head) + len(tail) + 1 + self.edits
        self.start, self.letters = len(head), sorted(tail)
        parts = regex.escape(head, literal_spaces=True), regex.escape(tail, literal_spaces=True)
        self.pattern = regex.compile(b"(?e)%s(?:%s){e<=%d}(?= )" % (*parts, self.edits))
        self.exchanged = regex.compile(b"%s(?:%s){s<=2}(?= )" % parts)

    def _match(self, text: bytes, low: int, high: int):
        match = self.pattern.search(text, low, high)
        if match:
            return match
        match = self.exchanged.search(text, low, high)
        return match if match and sorted(match.group()[self.start :]) == self.letters else None

    def find(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Start -> (end, edits) of each match, starts being the space before the first word."""
        found: dict[int, tuple[int, int]] = {}
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                low = max(0, at - offset - self.edits)
                match = self._match(text, low, min(len(text), low + self.reach + 2 * self.edits))
                if match:
                    found[match.start()] = (match.end(), sum(match.fuzzy_counts))
                at = text.find(seed, at + 1)
        return found


def _places(text: bytes, phrase: bytes):
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


@lru_cache(maxsize=4)
def _open_scan(base: tuple, more: tuple):
    exact = [(f" {phrase} ".encode(), label) for phrase, label in base]
    other = [(f" {phrase} ".encode(), label) for phrase, label in more]
    fuzzy = [_Fuzzy(phrase, label) for phrase, label in base + more if any(len(w) >= SHORT_WORD for w in phrase.split())]

    def scan(text: bytes) -> tuple:
        words = text.translate(_WORDS).split()
        text = b" " + b" ".join(words) + b" "
        base_at = {(at, len(p) - 1): label for p, label in exact for at in _places(text, p)}
        spans = {at: (end, label, 0, 1.0) for (at, end), label in base_at.items()}
        spans |= {at: (len(p) - 1, label, 0, 1.0) for p, label in other for at in _places(text, p)}
        for notice in fuzzy:
            for at, (end, edits) in notice.find(text).items():
                spans.setdefault(at, (end - at, notice.label, edits, 1 - edits / notice.length))
        rows, word, seen = [], 0, 0
        index = {}
        for at in sorted(spans):
            word, seen = word + text.count(b" ", seen, at), at
            length, label, edits, _ = spans[at]
            index[at] = word
            rows.append({"label": label, "first_word": word, "n_words": text.count(b" ", at, at + length), "edits": edits})
        starts = [index[at] for at, _ in base_at]
        return (
            len(words), len(base_at), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(set(base_at.values()))), ",".join(sorted({r["label"] for r in rows})),
            max((s[3] for s in spans.values()), default=0.0), rows,
        )

    return scan


def license_notices(
    text: Column | str, base: dict[str, str] = NOTICES, more: dict[str, str] = MORE_NOTICES
) -> Column:
    """Struct with the notices of each whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places
    of the base notices and the smallest and largest word they start at (null
    without any); ``base_labels`` and ``labels``: distinct, sorted and joined by
    commas; ``score``: 1 for a notice given in full, less for edits, 0 without
    any; ``spans``: label, first word, number of words and edits of each notice.
    Null and empty texts have no words and no notices.
    """
    return score_texts(text, FIELDS, _open_scan, tuple(base.items()), tuple(more.items()))
