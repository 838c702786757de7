"""Exact token counts at every prefix of a text, for a BPE model of the ``sentencepiece`` library.

The encoding of a prefix ends in exactly one token that agrees with the last
token of the shorter prefix before it, so counts follow by dynamic programming
from left to right: count[i] = count[i - length of last token] + 1. No merge
crosses a space, so the table of a text is put together from the tables of its
words, and words seen before are not counted again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from crashlens.llm.shared import map_texts

SPACE = "▁"
MEMO_SIZE = 1_000_000
MEMO_CHARS = 64
SPACED_WORDS = re.compile(" +[^ ]*")


class PrefixCounter:
    """Token counts of prefixes under one model, a BPE model with byte fallback that keeps all white space."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = model.vocab_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.scores = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in plain}
        if any(" " in piece.lstrip(" ") for piece in self.scores):
            raise ValueError("a piece of this model crosses a space")
        # For the last three characters of a prefix: how long a token that ends there can be.
        self.lengths: dict[str, list[int]] = {}
        for length, ending in sorted({(len(piece), piece[-3:]) for piece in self.scores}, reverse=True):
            self.lengths.setdefault(ending, []).append(length)
        self.full_lengths: dict[str, list[int]] = {}
        self.agree: dict[tuple[str, str], bool] = {}
        self.memo: dict[str, int] = {}

    def _lengths_of(self, ending: str) -> list[int]:
        if len(self.full_lengths) > MEMO_SIZE:
            self.full_lengths.clear()
        tails = [ending[k:] for k in range(len(ending))]
        found = self.full_lengths[ending] = [n for t in tails for n in self.lengths.get(t, []) if n >= 3 or n == len(t)]
        return found

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by plain merging: best score first, then leftmost."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def table(self, word: str, lasts: list[str], counts: list[int], known: int = 0) -> None:
        """Fill last tokens and counts for the prefixes of ``word`` longer than ``known``."""
        del lasts[known + 1 :], counts[known + 1 :]
        scores, agree, lengths = self.scores, self.agree, self.full_lengths
        for end in range(known + 1, len(word) + 1):
            for length in lengths.get(word[max(0, end - 3) : end]) or self._lengths_of(word[max(0, end - 3) : end]):
                start = end - length
                if start >= 0 and (token := word[start:end]) in scores:
                    pair = (lasts[start], token)
                    fits = agree.get(pair)
                    if fits is None:
                        fits = agree[pair] = self.merged(pair[0] + token) == [t for t in pair if t]
                    if fits:
                        lasts.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:  # a character without a piece becomes its bytes
                lasts.append(word[end - 1])
                counts.append(counts[end - 1] + len(word[end - 1].encode()))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text."""
        if len(self.memo) > MEMO_SIZE:
            self.memo.clear()
        if len(self.agree) > MEMO_SIZE:
            self.agree.clear()
        cut = [self._words(text) for text in texts]
        unseen = sorted(set().union(*cut) - self.memo.keys())
        memo, once = self.memo, {}
        lasts, counts, before = [""], [0], ""
        for word in unseen:  # in order, so that a word starts from the prefix it shares with the one before
            spaced, shared = " " + word, 0
            for a, b in zip(spaced, before):
                if a != b:
                    break
                shared += 1
            self.table(spaced, lasts, counts, shared)
            (memo if len(word) <= MEMO_CHARS else once)[word] = counts[-1]
            before = spaced
        if once:
            memo = {**once, **{w: memo[w] for words in cut for w in words if w not in once}}
        return [sum(map(memo.__getitem__, words)) for words in cut]

    def prefix_counts(self, text: str) -> np.ndarray:
        """counts[i] is the number of tokens of text[:i], for every i up to the whole text."""
        out, total = [0], 0
        for k, word in enumerate(self._words(text)):
            lasts, counts = [""], [0]
            self.table(" " + word, lasts, counts)
            # The first word's space is added by the model, not part of the text.
            out += [total + c for c in (counts[2:] if k == 0 else counts[1:])]
            total += counts[-1]
        return np.array(out if text else [0])

    @staticmethod
    def _words(text: str) -> list[str]:
        """The text cut before each run of spaces, less one space each."""
        if not text:
            return []
        if "  " in text or text[0] == " " or SPACE in text:
            return [word[1:] for word in SPACED_WORDS.findall(" " + text.replace(SPACE, " "))]
        return text.split(" ")


_counters: dict[int, PrefixCounter] = {}


def _counter_of(docs: DataFrame, model: str):
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # the model file, under 1 MB

    key = id(shared)

    def counter() -> PrefixCounter:
        if key not in _counters:
            _counters.clear()
            _counters[key] = PrefixCounter(shared.value)
        return _counters[key]

    return counter


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per row of ``docs``.

    A null or empty text has no bytes and no tokens.
    """
    counter = _counter_of(docs, model)

    def run(texts: list[str]) -> list:
        return [
            pa.array([len(t.encode()) for t in texts], pa.int64()),
            pa.array(counter().count(texts), pa.int64()),
        ]

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long", run)


def fit_to_budget(
    docs: DataFrame, model: str, budget: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``n_chars``: the length of the longest prefix of each text that needs at most ``budget`` tokens."""
    counter = _counter_of(docs, model)

    def run(texts: list[str]) -> list:
        fits = [int(np.flatnonzero(counter().prefix_counts(t) <= budget)[-1]) for t in texts]
        return [pa.array(fits, pa.int64())]

    return map_texts(docs, id_col, text_col, "n_chars long", run)
