"""Encoding text with a SentencePiece vocabulary, and decoding it, by a batched Viterbi search.

Many words advance together, one character at a time: hashes of all
substrings that end there probe the sorted keys of the vocabulary, and the best
piece for each word is stored as its way back.

The vocabulary is of the byte-pair kind, where a path is not worth the sum of
its pieces. Instead a path is possible only if each neighbouring pair of pieces
is what merging their joined text gives; exactly one path is, and it is the
byte-pair encoding. Its pieces have weight 0, all others minus infinity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.words import mixed

SPACE = "▁"
#: Characters of the words whose pieces are remembered in one task; each word counts as some more.
#: Frequent words soon come back after a clearing, and more memory than this saves no time.
REMEMBERED_CHARS, WORD_COST = 1_500_000, 20
#: Longer words are encoded anew in each batch: they rarely come again.
LONGEST_REMEMBERED = 64
#: Bits of the table that holds recently seen neighbours.
RECENT_BITS = 19
#: Leading bits of a hash that tell where among the sorted keys it can be.
SLOT_BITS = 18
#: Characters of words that advance together, each counted as long as the longest.
BATCH_CHARS = 1 << 17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sums(codes: np.ndarray) -> np.ndarray:
    """Polynomial of each row of characters; mixed, it is the row's hash."""
    value = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        value = value * _MULTIPLIER + column.astype(np.uint64) + np.uint64(1)
    return value


def _text_sums(texts: list[str]) -> np.ndarray:
    """The polynomials of texts of any length."""
    sizes = np.array(list(map(len, texts)))
    sums = np.zeros(len(texts), np.uint64)
    for length in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == length)
        sums[at] = _sums(_codes([texts[i] for i in at.tolist()], length))
    return sums


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _packed(ids: list[int] | np.ndarray) -> bytes:
    return np.asarray(ids, np.int32).tobytes()


@dataclass
class Vocabulary:
    """Pieces with their merge order; built once and sent to the tasks."""

    pieces: list[str]
    ranks: dict[str, int]
    byte_ids: list[int]
    prefix_space: bool = True
    keys: np.ndarray = field(init=False)
    key_ids: np.ndarray = field(init=False)
    key_ranks: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if piece in self.ranks}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("a piece goes on after a space, so words can't be encoded alone")
        self.longest = max(map(len, self.ranks))
        keys = mixed(_text_sums(list(self.ranks)))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids = np.array([self.ids[p] for p in self.ranks])[order]
        self.key_ranks = np.array(list(self.ranks.values()))[order]
        slots, first, sizes = np.unique(self._slots(self.keys), return_index=True, return_counts=True)
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[slots] = first
        self.most_in_slot = int(sizes.max())
        self._record_merges()
        # Characters that no piece holds never merge, so words end there too.
        cuts = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.ranks))
        self.word = re.compile(f"{SPACE}*[^{SPACE}{cuts}]+|{SPACE}+|[{cuts}]" if cuts else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.bytes = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])

    @cached_property
    def encoder(self) -> PieceEncoder:
        """The encoder of this process: later tasks find the words that earlier ones learned.

        It goes when the vocabulary does, so other jobs get its memory back.
        """
        return PieceEncoder(self)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a byte-pair SentencePiece model with byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in numbers]
        plain = [i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        order = sorted(plain, key=lambda i: -model.get_score(i))
        byte_ids = [i for i in numbers if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no byte pieces, so some texts can't be restored")
        return cls(pieces, {pieces[i]: rank for rank, i in enumerate(order)}, byte_ids)

    def merges(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Byte-pair encoding of a short text: the rank of each next merge and the parts before it.

        The last parts are the encoding; no merge follows, and their rank is the number of ranks.
        """
        parts, never = list(text), len(self.ranks)
        while True:
            rank, i = min(((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(pairwise(parts))), default=(never, 0))
            yield rank, parts
            if rank == never:
                return
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _record_merges(self) -> None:
        """Note how the first and the last part of every piece grow while its characters merge."""
        self.first_step = np.zeros(len(self.pieces), np.int32)
        # The last two places are for -1 and -2: what is no piece never has to merge.
        self.whole = np.ones(len(self.pieces) + 2, bool)
        ranks, heads, tails = [], [], []
        for piece, i in self.ids.items():
            self.first_step[i] = len(ranks)
            for rank, parts in self.merges(piece):
                ranks.append(rank)
                heads.append(parts[0])
                tails.append(parts[-1])
            self.whole[i] = len(parts) == 1
        self.next_rank = np.array(ranks, np.int32)
        self.head_sums, self.tail_sums = _text_sums(heads), _text_sums(tails)
        self.head_shifts = np.array([pow(int(_MULTIPLIER), n, 1 << 64) for n in range(self.longest + 1)], np.uint64)[list(map(len, heads))]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Which hashes are those of pieces, and the places of these among the keys."""
        at = self.slots[self._slots(hashes)]
        likely = np.nonzero(at >= 0)
        at, wanted = at[likely], hashes[likely]
        for _ in range(self.most_in_slot - 1):
            at += self.keys[at] < wanted
            np.minimum(at, len(self.keys) - 1, out=at)
        found = self.keys[at] == wanted
        return tuple(axis[found] for axis in likely), at[found]

    def fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces gives just these pieces.

        Both merge as they do alone until a merge across their border comes first.
        """
        fits = self.whole[left] & self.whole[right]
        # Characters without a piece stay alone, so their neighbours only have to be whole.
        open_ = np.flatnonzero(fits & (left >= 0) & (right >= 0))
        a, b = self.first_step[left[open_]], self.first_step[right[open_]]
        never = len(self.ranks)
        while len(open_):
            across = np.full(len(open_), never)
            (found,), at = self.find(mixed(self.tail_sums[a] * self.head_shifts[b] + self.head_sums[b]))
            across[found] = self.key_ranks[at]
            in_left, in_right = self.next_rank[a], self.next_rank[b]
            # Of equal merges the leftmost comes first.
            joined = (across < in_left) & (across <= in_right) & (across < never)
            fits[open_[joined]] = False
            on = ~joined & (np.minimum(in_left, in_right) < never)
            step_left = in_left <= in_right
            open_, a, b = open_[on], (a + step_left)[on], (b + ~step_left)[on]
        return fits


class PieceEncoder:
    """Encodes texts within one process; remembers frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, bytes] = {}  # piece numbers of 32 bits each
        self.held = 0  # characters of these words
        self.recent = np.full(1 << RECENT_BITS, -2, np.int64)  # twice the pair, plus 1 if it fits

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece numbers of each text."""
        find, space_bytes = self.vocabulary.word.findall, _packed([self.vocabulary.byte_ids[b] for b in SPACE.encode()])
        split = []
        for text in texts:
            # A literal space symbol is kept apart from spaces by its bytes.
            parts = text.split(SPACE)
            lead = " " if self.vocabulary.prefix_space and text else ""
            split.append([find(((lead if k == 0 else "") + part).replace(" ", SPACE)) for k, part in enumerate(parts)])
        every = set().union(*(part for parts in split for part in parts))
        new = every.difference(self.words)
        self._learn(new)
        result = []
        for parts in split:
            ids = space_bytes.join(b"".join(map(self.words.__getitem__, part)) for part in parts)
            result.append(np.frombuffer(ids, np.int32).tolist())
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.words[word]
            else:
                self.held += len(word) + WORD_COST
        if self.held > REMEMBERED_CHARS:
            # Words that came back stay, unless they fill half of the memory by themselves.
            back = {word: self.words[word] for word in every - new}
            self.held = sum(map(len, back)) + WORD_COST * len(back)
            if self.held > REMEMBERED_CHARS // 2:
                back, self.held = {}, 0
            self.words = back
        return result

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell."""
        data = b"".join(map(self.vocabulary.bytes.__getitem__, ids))
        return data[1 if self.vocabulary.prefix_space and data else 0 :].decode(errors="replace")

    def _learn(self, words: set[str]) -> None:
        falling, start = sorted(words, key=len, reverse=True), 0
        while start < len(falling):
            stop = start + max(1, BATCH_CHARS // len(falling[start]))
            self._viterbi(falling[start:stop])
            start = stop

    def _viterbi(self, words: list[str]) -> None:
        """Store the pieces of words, which come with the longest first."""
        v, n, length = self.vocabulary, len(words), len(words[0])
        lengths = np.array(list(map(len, words)))
        going = np.cumsum(np.bincount(lengths)[::-1])[::-1].tolist()  # words of at least each length
        codes = _codes([word.ljust(length, "\0") for word in words], length)
        # The last piece of the words' first characters, and where it begins. -1: a character
        # without a piece. The column before the first character stands for the word's start.
        last = np.full((n, length + 1), -2, np.int64)
        back = np.zeros((n, length + 1), np.int64)
        values = np.zeros((n, 0), np.uint64)
        for end in range(1, length + 1):
            # Hashes of the substrings from each of the latest starts to this end.
            n = going[end]
            values = np.hstack([values[:n], np.zeros((n, 1), np.uint64)])[:, -v.longest :] * _MULTIPLIER
            values += codes[:n, end - 1, None].astype(np.uint64) + np.uint64(1)
            first = end - values.shape[1]
            (row, column), at = v.find(mixed(values))
            piece, start = v.key_ids[at], first + column
            alone = np.ones(n, bool)
            alone[row[start == end - 1]] = False
            bare = np.flatnonzero(alone)  # words whose character here has no piece
            row, start = np.concatenate([row, bare]), np.concatenate([start, np.full(len(bare), end - 1)])
            piece = np.concatenate([piece, np.full(len(bare), -1)])
            fit = self._fitting(last[row, start], piece)
            last[row[fit], end], back[row[fit], end] = piece[fit], start[fit]
        # All words walk back together; places before a word's first piece stay -3.
        steps, end, every = [], lengths, np.arange(len(words))
        while end.any():
            steps.append(np.where(end > 0, last[every, end], -3))
            end = np.where(end > 0, back[every, end], 0)
        path = np.stack(steps[::-1], axis=1)
        used = path != -3
        ids, stops = _packed(path[used]), (4 * np.cumsum(used.sum(1))).tolist()
        for word, start, stop in zip(words, [0, *stops], stops, strict=False):
            self.words[word] = ids[start:stop]
        for i in np.flatnonzero((path == -1).any(1)):
            self.words[words[i]] = self._with_bytes(words[i], path[i][used[i]].tolist())

    def _with_bytes(self, word: str, path: list[int]) -> bytes:
        """Put the bytes of characters without a piece into a word's pieces."""
        ids, at = [], 0
        for piece in path:
            length = len(self.vocabulary.pieces[piece]) if piece >= 0 else 1
            ids += [piece] if piece >= 0 else [self.vocabulary.byte_ids[b] for b in word[at : at + length].encode()]
            at += length
        return _packed(ids)

    def _fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether neighbours fit; remembers those seen recently."""
        size = len(self.vocabulary.pieces) + 2
        pairs = (left + 2) * size + right + 2
        slots = (pairs.astype(np.uint64) * _MULTIPLIER >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        recent = self.recent[slots]
        missed = np.flatnonzero(recent >> 1 != pairs)
        recent[missed] = pairs[missed] * 2 + self.vocabulary.fitting(left[missed], right[missed])
        self.recent[slots[missed]] = recent[missed]
        return (recent & 1).astype(bool)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns the id under its own name, ``ids`` (piece numbers), ``n_tokens`` and
    ``restored`` (whether decoding gives back the exact text). Null and empty
    texts have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = encoder.encode(texts)
                restored = [encoder.decode(i) == text for i, text in zip(ids, texts, strict=True)]
                lengths = np.array([0, *map(len, ids)])
                flat = pa.array(np.concatenate([np.array(i, np.int32) for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), flat),
                        pa.array(lengths[1:], pa.int32()),
                        pa.array(restored),
                    ],
                    names=["id", "ids", "n_tokens", "restored"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, ids array<int>, n_tokens int, restored boolean"
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
