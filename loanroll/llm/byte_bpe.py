"""Byte-level BPE by a lazily determinised finite-state transducer.

Merging by rank gives every prefix of a piece exactly one encoding, whose last
token must be compatible with the one before it: merging the bytes of the two
gives the two again. That makes encoding a finite-state job. A thread of the
non-deterministic machine stands inside a token that may still be completed;
it holds the bytes read since the last token, that token, and the tokens not
yet emitted. A state of the deterministic machine is the set of live threads.
States and transitions are made when a text first needs them. Tokens that all
threads agree on are emitted at once, so output lags input by a bounded number
of bytes.

Decoding turns ids into bytes block by block and feeds them to an incremental
UTF-8 decoder, which holds back a character cut by a block's end.
"""

from __future__ import annotations

import codecs
import hashlib
import marshal
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column

from loanroll.llm.text_udf import score_texts
from loanroll.llm.token_lengths import SPLIT, read_ranks

#: States and encoded pieces kept in each Python worker.
STATES = 400_000
MEMO = 120_000
BLOCK = 8_192
#: After every rank.
NEVER = 1 << 60


class _Edges(dict):
    """Token -> the parts that stand at its left and right edge while merging builds it.

    Each edge lists (rank at which the part is replaced by a larger one, part).
    None if merging the token's bytes doesn't give the token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, token: bytes) -> tuple[list, list] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        left, right = [], []
        while len(parts) > 1:
            # Adjacent parts of lowest rank are merged, leftmost first.
            best, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                self[token] = None
                return None
            if at == 0:
                left.append((best, parts[0]))
            if at == len(parts) - 2:
                right.append((best, parts[-1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        edges = self[token] = (left + [(NEVER, token)], right + [(NEVER, token)])
        return edges


class _State:
    """Live threads, and where the bytes met so far lead.

    A worker holds hundreds of thousands of states, most of which go on with one byte only.
    So the first ``byte`` met, the tokens ``emitted`` after it and the ``next`` state are
    attributes; ``more`` maps further bytes to such pairs. Threads are looked at only for
    a new byte and kept packed. ``rest`` has the tokens not yet emitted if the piece ends here.
    """

    __slots__ = ("threads", "rest", "byte", "emitted", "next", "more")

    def __init__(self, threads: bytes, rest: tuple[int, ...]):
        self.threads, self.rest = threads, rest
        self.forget()

    def forget(self) -> None:
        """Drop all that leads to other states."""
        self.byte, self.emitted, self.next, self.more = -1, (), None, None

    def remember(self, byte: int, emitted: tuple[int, ...], following: _State) -> None:
        """Note where a new byte leads."""
        if self.next is None:
            self.byte, self.emitted, self.next = byte, emitted, following
        else:
            self.more = self.more or {}
            self.more[byte] = emitted, following


def _packed(threads: tuple) -> bytes:
    """Equal threads give equal bytes; later versions of the format mark shared objects."""
    return marshal.dumps(threads, 2)


class _Pieces(dict):
    """Piece of text -> its ids."""

    def __init__(self, encode_piece):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= MEMO:
            self.clear()
        ids = self[piece] = self.encode_piece(piece.encode())
        return ids


class ByteBpe:
    """Encoder and decoder for a table of token bytes and ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges = _Edges(ranks)
        self.states: dict[bytes, _State] = {}
        self.pieces = _Pieces(self.encode_piece)
        self.split = regex.compile(SPLIT).findall

    def compatible(self, last: bytes | None, token: bytes) -> bool:
        """Whether merging leaves ``token`` as it is after ``last``: no merge crosses the border first."""
        edges = self.edges[token]
        if edges is None or last is None:
            return edges is not None
        before, after, rank = self.edges[last][1], edges[0], self.ranks.get
        i = j = 0
        while True:
            (until, a), (until_after, b) = before[i], after[j]
            across = rank(a + b, NEVER)
            if across < until and across <= until_after:
                return False
            if until == until_after == NEVER:
                return True
            if until <= until_after:
                i += 1
            else:
                j += 1

    def state(self, threads: tuple) -> _State:
        """The state with these threads, made if it is new."""
        packed = _packed(threads)
        found = self.states.get(packed)
        if found is None:
            if len(self.states) >= STATES:
                for old in self.states.values():
                    old.forget()
                self.states.clear()
            found = self.states[packed] = _State(packed, threads[-1][2])
        return found

    def step(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        """Tokens emitted and the next state after one more byte, remembered in the state."""
        threads, done, read = [], None, bytes((byte,))
        for tail, last, pending in marshal.loads(state.threads):
            tail += read
            if done is None and tail in self.ranks and self.compatible(last, tail):
                rank = self.ranks[tail]
                done = (b"", self.tokens[rank], pending + (rank,))
            if tail in self.prefixes:
                threads.append((tail, last, pending))
        threads.append(done)
        agreed, shortest = 0, done[2]
        for _, _, pending in threads:
            if len(pending) < len(shortest):
                shortest = pending
        while agreed < len(shortest) and all(t[2][agreed] == shortest[agreed] for t in threads):
            agreed += 1
        if agreed:
            threads = [(tail, last, pending[agreed:]) for tail, last, pending in threads]
        move = shortest[:agreed], self.state(tuple(threads))
        state.remember(byte, *move)
        return move

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        state, ids = self.state(((b"", None, ()),)), []
        for byte in piece:
            if state.byte == byte:
                emitted, state = state.emitted, state.next
            else:
                emitted, state = state.more and state.more.get(byte) or self.step(state, byte)
            if emitted:
                ids += emitted
        return (*ids, *state.rest)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without special tokens."""
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids in parts; bytes that aren't UTF-8 become U+FFFD."""
        ids = list(ids)
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), BLOCK):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + BLOCK])))
        yield decoder.decode(b"", final=True)


def open_bpe(ranks: str, folder: str | None = None) -> ByteBpe:
    """A new encoder of a rank file."""
    return ByteBpe(read_ranks(ranks, folder))


def _open_encoder(ranks: str, folder: str | None):
    bpe = open_bpe(ranks, folder)

    def encode(text: bytes) -> tuple[list[int], int, bool]:
        text = text.decode()
        ids = bpe.encode(text)
        return ids, len(ids), "".join(bpe.decode(ids)) == text

    return encode


def _open_decoded(ranks: str, folder: str | None):
    bpe = open_bpe(ranks, folder)

    def round_trip(text: bytes) -> tuple[int, str, str]:
        ids = bpe.encode(text.decode())
        decoded = hashlib.sha256()
        for part in bpe.decode(ids):
            decoded.update(part.encode())
        return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), decoded.hexdigest()

    return round_trip


def encode_text(text: Column | str, ranks: str, folder: str | None = None) -> Column:
    """Struct of ``ids``, ``n_tokens`` and ``lossless`` (decoding gives the text again) of each whole text.

    A null text counts as empty and has no tokens.
    """
    fields = {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64(), "lossless": pa.bool_()}
    return score_texts(text, fields, _open_encoder, ranks, folder)


def encoding_digests(text: Column | str, ranks: str, folder: str | None = None) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` after encoding and decoding each text.

    The first digest is over the decimal ids joined by commas, the second over
    the bytes decoded from the ids. A null text counts as empty.
    """
    fields = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return score_texts(text, fields, _open_decoded, ranks, folder)
