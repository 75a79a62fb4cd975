"""Token counts of whole texts from a tokenizer compiled into finite-state transducers.

A byte-level BPE tokenizer works in two steps: it cuts a text into pieces by a
pattern, then merges the bytes of each piece into tokens. Merging is compiled
into a deterministic transducer that reads one symbol at a time and whose
transitions carry how many tokens the piece gains (or loses, when a longer
token replaces several). States and transitions are made when a text first
needs them.

A single space between two other characters puts the whole machine back into
its start state. The state map of the text between two such places is therefore
a constant with a count, and composing the maps of consecutive chunks is adding
their counts: one prefix sum over all chunks of a batch gives every text's total.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import split_words

MAX_STATES = 200_000  # compiled states kept by a worker; beyond that, compilation starts anew
MAX_CHUNKS = 400_000  # a worker that has counted more chunks forgets them
MAX_CHUNK_CHARS = 64  # longer chunks are counted but not kept
MAX_SIDE_BY_SIDE = 64  # symbols; longer pieces are read alone
TEXTS = 1024  # counted together

_RESET = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
_MARKS = "[#$%&*!?.,;:]+"  # a run of them is a piece of its own
_WORD = re.compile(f" ?{_LETTERS}")
_WORDS = re.compile(rf" ?{_LETTERS}(?:{_MARKS})?(?:\n{_LETTERS}(?:{_MARKS})?)*")  # a single line end is a piece of its own, too
_PIECE = re.compile(rf" ?{_LETTERS}|{_MARKS}|\n")
_IRREGULAR = -1  # instead of a count
NO_GAIN = 1 << 15  # stands for no token gained, as a longer token can also replace several


class MergeTransducer:
    """Deterministic transducer from the symbols of a piece to its number of tokens.

    After a prefix of a piece, the state holds each earlier cut from which a
    longer token could still grow: the symbols since that cut, the token that
    ends there, and how many tokens fewer there were. A token may follow
    another one only if merging the two together gives just these two, so the
    last token of every prefix is determined, and so is its count.
    """

    def __init__(self, vocabulary: set[str], ranks: dict[tuple[str, str], int]):
        self.ranks = ranks
        self.made = {t: (-1, "", "") for t in vocabulary if len(t) == 1}  # rank and parts of the merge that makes each token
        for (left, right), rank in sorted(ranks.items(), key=lambda r: r[1]):
            token = left + right
            if token in vocabulary and token not in self.made and left in self.made and right in self.made:
                if self._may_follow(left, right, rank):
                    self.made[token] = rank, left, right
        self.growing = {t[:k]: t[:k] for t in self.made for k in range(1, len(t))}
        self.restart()

    def restart(self) -> None:
        """Forget the compiled states."""
        self.states: dict[tuple, int] = {}  # number of each state, by its cuts
        self.cuts: list[tuple] = []  # three items for each cut
        self.moves: dict[int, int] = {}  # by state and symbol: the next state and the tokens gained, packed into a number
        self._state(("", "", 0))

    def _state(self, cuts: tuple) -> int:
        number = self.states.setdefault(cuts, len(self.cuts))
        if number == len(self.cuts):
            self.cuts.append(cuts)
        return number

    def _may_follow(self, before: str, token: str, limit: int = 1 << 62) -> bool:
        """Whether no merge of a rank below ``limit`` joins symbols of both tokens.

        Undoes the merges of both, the latest first: a pair that meets at the
        border is joined if its merge comes before those that were undone.
        """
        ranks, made = self.ranks, self.made
        while True:
            if ranks.get((before, token), limit) < limit:
                return False
            (rank, _, right), (other, left, _) = made[before], made[token]
            if rank > other:
                before, limit = right, rank
            elif other >= 0:
                token, limit = left, other + 1  # of equal merges, the one further left comes first
            else:
                return True

    def _last_token(self, cuts: tuple, symbol: str) -> tuple[str, int]:
        """The token that ends with ``symbol``, and how many tokens it adds."""
        made = self.made
        for i in range(0, len(cuts), 3):
            token = cuts[i] + symbol
            if token in made and (not cuts[i + 1] or self._may_follow(cuts[i + 1], token)):
                return token, cuts[i + 2] + 1
        raise ValueError(f"{symbol!r} is no symbol of the tokenizer")

    def _compile(self, state: int, symbol: str) -> int:
        """Make the transition that reads ``symbol``."""
        cuts, growing, following = self.cuts[state], self.growing, ()
        token, gained = self._last_token(cuts, symbol)
        for i in range(0, len(cuts), 3):
            since = growing.get(cuts[i] + symbol)
            if since:
                following += since, cuts[i + 1], cuts[i + 2] - gained
        number = self._state(following + ("", token, 0))
        move = self.moves[state << 10 | ord(symbol)] = number << 16 | gained + NO_GAIN
        return move

    def count(self, piece: str) -> int:
        """Number of tokens of a piece."""
        if len(self.cuts) > MAX_STATES:
            self.restart()
        state, total, known = 0, 0, self.moves.get
        for symbol in piece[:-1]:
            move = known(state << 10 | ord(symbol)) or self._compile(state, symbol)
            state = move >> 16
            total += move & 0xFFFF
        return total - NO_GAIN * (len(piece) - 1) + self._last_token(self.cuts[state], piece[-1])[1]  # no state follows

    def count_all(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of many pieces, read side by side: each transition is looked up once for all of them.

        ``symbols`` holds the pieces one after another; each starts where the one before ends.
        """
        if len(self.cuts) > MAX_STATES:
            self.restart()
        sizes = np.diff(ends)
        order = np.argsort(-sizes, kind="stable")
        start, sizes = ends[:-1][order], sizes[order]
        state, total, known = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), self.moves.get
        alone = int(np.searchsorted(-sizes, -MAX_SIDE_BY_SIDE))
        for i in range(alone):
            total[i] = self.count("".join(map(chr, symbols[start[i] : start[i] + sizes[i]])))
        for k in range(sizes[alone] if alone < len(sizes) else 0):
            ending, going = np.searchsorted(-sizes, (-k, -k - 1))
            keys = state[alone:ending] << 10 | symbols[start[alone:ending] + k]
            distinct, place = np.unique(keys[: going - alone], return_inverse=True)
            moves = [known(key) or self._compile(key >> 10, chr(key & 1023)) for key in distinct.tolist()]
            move = np.array(moves, np.int64)[place]
            state[alone:going] = move >> 16
            total[alone:going] += (move & 0xFFFF) - NO_GAIN
            distinct, place = np.unique(keys[going - alone :], return_inverse=True)
            gained = [self._last_token(self.cuts[key >> 10], chr(key & 1023))[1] for key in distinct.tolist()]
            total[going:ending] += np.array(gained, np.int64)[place]
        counts = np.empty_like(total)
        counts[order] = total
        return counts


class TokenCounter(dict):
    """Token counts of texts. As a dict: counts of `` word`` by ``word``, made when a text first holds it."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        special = [t["content"] for t in spec["added_tokens"]]
        plain = (model["type"], cut.get("type"), spec["normalizer"]) == ("BPE", "ByteLevel", None)
        if not plain or cut["add_prefix_space"] or not cut["use_regex"] or any(re.search(r"\s", s) for s in special):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        self.transducer = MergeTransducer(set(model["vocab"]) - set(special), {p: i for i, p in enumerate(pairs)})
        self.cut = ByteLevel(add_prefix_space=False).pre_tokenize_str  # the file's own; its merges aren't needed twice
        every_byte = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]))
        self.symbols = np.zeros(256, np.int64)  # by byte
        self.symbols[list(every_byte.encode())] = [ord(s) for piece, _ in self.cut(every_byte) for s in piece]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")

    def _pieces(self, chunk: str) -> list[str]:
        if _WORD.fullmatch(chunk):
            return [chunk]
        if _WORDS.fullmatch(chunk) and not self.special.search(chunk):
            return _PIECE.findall(chunk)
        parts = self.special.split(chunk)
        pieces = [part[a:b] for part in parts if part for _, (a, b) in self.cut(part)]
        return pieces + [" "] * (len(parts) - 1)  # a special token counts as one, like a space

    def _count(self, chunks: list[str]) -> np.ndarray:
        """Tokens of chunks at whose ends the machine is in its start state."""
        pieces: dict[str, int] = {}
        numbers, owners = [], []
        for i, chunk in enumerate(chunks):
            for piece in self._pieces(chunk):
                numbers.append(pieces.setdefault(piece, len(pieces)))
                owners.append(i)
        encoded = [piece.encode() for piece in pieces]
        symbols = self.symbols[np.frombuffer(b"".join(encoded), np.uint8)]
        counts = self.transducer.count_all(symbols, np.cumsum([0, *map(len, encoded)]))
        totals = np.zeros(len(chunks), np.int64)
        np.add.at(totals, np.array(owners, np.int64), counts[np.array(numbers, np.int64)])
        return totals

    def _words(self, words: list[str]) -> np.ndarray:
        """Tokens of each `` word``, or ``_IRREGULAR``."""
        if len(self) > MAX_CHUNKS:
            self.clear()
        missing = [word for word in words if word not in self]
        new = [word for word in missing if word and not word[0].isspace() and not word[-1].isspace()]
        self.update(dict.fromkeys(missing, _IRREGULAR))  # stays so where the spaces around a word aren't single
        self.update(zip(new, self._count([" " + word for word in new]).tolist()))
        counts = np.array([self[word] for word in words], np.int64)
        for word in missing:
            if len(word) > MAX_CHUNK_CHARS:
                del self[word]
        return counts

    def _irregular(self, text: str) -> int:
        first, *rest = _RESET.split(text)
        return int(self._count([first, *(" " + chunk for chunk in rest)]).sum())

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, from one prefix sum over the chunks of many of them."""
        return np.concatenate([np.zeros(0, np.int64), *(self._totals(texts[i : i + TEXTS]) for i in range(0, len(texts), TEXTS))])

    def _totals(self, texts: list[str]) -> np.ndarray:
        words, numbers, ends = split_words(pa.array(texts, pa.large_string()))
        found = self._words(words.to_pylist())[numbers]
        del words, numbers
        pa.default_memory_pool().release_unused()  # counting goes on in Python's memory
        first = [text.partition(" ")[0] for text in texts]
        regular = np.array([bool(f) and f == f.strip() for f in first])
        found[ends[:-1]] = np.where(regular, self._count(first), _IRREGULAR)
        irregular = found == _IRREGULAR
        totals, n_irregular = (np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[ends]) for x in (found, irregular))
        for i in np.flatnonzero(n_irregular):
            totals[i] = self._irregular(texts[i])
        return totals


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def n_tokens(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, without begin or end tokens; 0 for null and empty texts.

    ``tokenizer_path`` names a byte-level BPE tokenizer file that every worker
    can open. Special tokens that a text spells out count as one token each.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(tokenizer_path).count(texts.tolist()))

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(documents: DataFrame, tokenizer_path: str, max_tokens: int = 1024) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``) of each ``text``.

    Every row stays, repeated ones too. Columns of these names are replaced.
    """
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
            "n_tokens": n_tokens(F.col("text"), tokenizer_path),
        }
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)
