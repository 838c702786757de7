"""Byte-pair encoding of many words at once, exactly as the ``tokenizers`` library does it.

A text is cut at spaces into pieces that no merge can cross, pieces seen
before come from a memo, and the rest are merged together: all words of one
length form a matrix, and each pass applies every word's best-ranked merge.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

NO_RANK = np.int32(2**31 - 1)
MEMO_SIZE = 1_000_000
MEMO_CHARS = 64  # longer pieces are encoded each time they occur
MATRIX_CHARS = 48  # longer words are merged one at a time

BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_AFTER_SPACE = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S) ")
NO_SPACE = "\ud800"  # marks a first piece; no valid text holds a lone surrogate


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """Merge rules as sorted arrays of pair keys with their rank and the id they make."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made[order]
        self.lookup = {int(k): (int(r), int(m)) for k, r, m in zip(self.keys, self.ranks, self.made)}
        # Pair keys hashed to slots, so that most lookups are one gather.
        self.slots = self._slots()

    def _slots(self) -> np.ndarray:
        slots = np.full(1 << 20, -1, dtype=np.int32)
        slots[self._hash(self.keys)] = np.arange(len(self.keys), dtype=np.int32)
        return slots

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions of pairs in the sorted rules, -1 where there is no such rule."""
        keys = left.astype(np.int64) << 32 | right
        at = self.slots[self._hash(keys)]
        hit = self.keys[at] == keys
        doubtful = np.flatnonzero(~hit & (at >= 0))
        at = np.where(hit & (at >= 0), at, -1)
        if len(doubtful):  # another rule took the slot
            sought = keys.ravel()[doubtful] if keys.ndim > 1 else keys[doubtful]
            found = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
            at.ravel()[doubtful] = np.where(self.keys[found] == sought, found, -1)
        return at

    def merge_one(self, ids: list[int]) -> list[int]:
        """Merge one long word, keeping its live pairs in a heap."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n and (rule := self.lookup.get(ids[i] << 32 | ids[j])):
                heapq.heappush(heap, (rule[0], i, ids[i], ids[j], rule[1]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, left, right, made = heapq.heappop(heap)
            j = after[i] if ids[i] == left else n
            if j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [x for x in ids if x >= 0]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Token ids (little-endian unsigned 32-bit) of words given as concatenated symbol ids."""
        out: list[bytes] = [b""] * len(lengths)
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            words = np.flatnonzero(lengths == length)
            if length > MATRIX_CHARS:
                for w in words:
                    ids = self.merge_one(symbols[starts[w] : starts[w] + length].tolist())
                    out[w] = np.array(ids, dtype="<u4").tobytes()
            elif length:
                self._merge_matrix(symbols[starts[words, None] + np.arange(length)], words, out)
        return out

    def _merge_matrix(self, ids: np.ndarray, words: np.ndarray, out: list[bytes]) -> None:
        rules = self.find(ids[:, :-1], ids[:, 1:])
        while True:
            width = ids.shape[1]
            if width == 1:
                _emit(ids, words, out)
                return
            ranks = np.where(rules >= 0, self.ranks[rules], NO_RANK)
            at = ranks.argmin(axis=1)
            rows = np.arange(len(ids))
            live = ranks[rows, at] != NO_RANK
            if not live.all():
                _emit(ids[~live], words[~live], out)
                ids, rules, words, at = ids[live], rules[live], words[live], at[live]
                rows = rows[: len(ids)]
            if not len(ids):
                return
            made = self.made[rules[rows, at]]
            keep = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
            ids = np.take_along_axis(ids, keep, axis=1)
            ids[rows, at] = made
            if width == 2:
                continue
            rules = np.take_along_axis(rules, keep[:, :-1], axis=1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            rules[left, at[left] - 1] = self.find(ids[left, at[left] - 1], made[left])
            rules[right, at[right]] = self.find(made[right], ids[right, at[right] + 1])


def _emit(ids: np.ndarray, words: np.ndarray, out: list[bytes]) -> None:
    data, size = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
    for k, w in enumerate(words.tolist()):
        out[w] = data[k * size : k * size + size]


class PieceEncoder:
    """Encodes whole texts with a byte-level BPE vocabulary file of the ``tokenizers`` library.

    Two kinds are known: plain byte-level vocabularies, where a word carries
    the space before it, and lower-casing ones that drop white space and mark
    word ends. ``frequent`` may answer pieces before they are merged.
    """

    def __init__(self, content: bytes, frequent: Callable[[list[str]], list[bytes | None]] | None = None):
        spec = json.loads(content)
        vocab, suffix = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        self.merges = Merges(vocab, spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int32)
        self.last = np.array([vocab[c + suffix] for c in characters], dtype=np.int32)
        self.keeps_space = not suffix
        pattern = BYTE_LEVEL_PATTERN if self.keeps_space else _split_pattern(spec)
        self.words = regex.compile(pattern)
        self.frequent = frequent
        self.memo: dict[str, bytes] = {}
        values = {c: b for b, c in enumerate(characters)}
        size = max(max(vocab.values()), *self.special.values(), 0) + 1 if self.special else max(vocab.values()) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if all(c in values for c in token):
                self.token_bytes[i] = bytes(values[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self._pieces(text) for text in texts]
        if len(self.memo) > MEMO_SIZE:
            self.memo.clear()
        memo = self.memo
        unseen = set().union(*cut) - memo.keys()
        once = {}
        if unseen:
            pieces = list(unseen)
            for piece, ids in zip(pieces, self._encode_pieces(pieces)):
                (memo if len(piece) <= MEMO_CHARS else once)[piece] = ids
        if once:
            memo = {**once, **{p: memo[p] for c in cut for p in c if p not in once}}
        return [b"".join(map(memo.__getitem__, pieces)) for pieces in cut]

    def encode_spaced(self, words: list[str]) -> list[bytes]:
        """The ids of space-free words as they are inside a text, after a space."""
        return self._encode_pieces(words)

    def decode(self, ids: bytes) -> str:
        table = self.token_bytes
        data = b"".join([table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
        return data.decode("utf-8", errors="replace")

    def _pieces(self, text: str) -> list[str]:
        """Pieces whose encodings, put together, are the encoding of the text.

        Where words carry the space before them, a space between a
        non-space and anything starts a piece, and a marked first piece says
        that no space stood before it.
        """
        if self.special_split and "<|" in text and self.special_split.search(text):
            out = []
            for k, part in enumerate(self.special_split.split(text)):
                out += [part] if k % 2 else self._plain_pieces(part)
            return out
        return self._plain_pieces(text)

    def _plain_pieces(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.keeps_space:
            return text.split(" ")
        pieces = CUT.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")
        pieces[0] = NO_SPACE + pieces[0]
        return pieces

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        done: list[bytes | None] = self.frequent(pieces) if self.frequent else [None] * len(pieces)
        words: list[bytes] = []
        spans = []
        for k, piece in enumerate(pieces):
            if done[k] is None:
                if piece in self.special:
                    done[k] = self.special[piece].to_bytes(4, "little")
                    continue
                plain = self._plain(piece)
                first = len(words)
                letters = piece if self.keeps_space else plain
                if letters.isalpha():  # one word; most pieces are
                    words.append(plain.encode())
                elif letters[-1:] in (".", ",") and letters[:-1].isalpha():
                    words += (plain[:-1].encode(), letters[-1].encode())
                else:
                    words += [w.encode() for w in self.words.findall(plain)]
                spans.append((k, first, len(words)))
        if words:
            lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            data = np.frombuffer(b"".join(words), dtype=np.uint8)
            symbols = self.inner[data]
            ends = np.cumsum(lengths) - 1
            symbols[ends] = self.last[data[ends]]
            ids = self.merges.merge(symbols, lengths)
            for k, a, b in spans:
                done[k] = b"".join(ids[a:b]) if b - a != 1 else ids[a]
        else:
            for k, _, _ in spans:
                done[k] = b""
        return done

    def _plain(self, piece: str) -> str:
        if self.keeps_space:
            return piece[1:] if piece[:1] == NO_SPACE else " " + piece
        if not piece.isascii():
            # Case is mapped character by character there, so a final sigma is not special.
            piece = unicodedata.normalize("NFC", piece).replace("\u03a3", "\u03c3")
        return piece.lower()


def _split_pattern(spec: dict) -> str:
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    return next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
