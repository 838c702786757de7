"""Finding personal data in texts, also where it is disguised.

Plain identifiers (e-mail addresses, IP addresses, payment cards, phone
numbers) are found as written. Disguised ones are found after a chain of
transducers has undone look-alike characters, spelled-out digits and "at" and
"dot" written as words; every edit keeps the source positions it stands for, so
a find in the normalised text maps back to the exact source characters.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import append_columns, free_name, map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# Letters that look like Latin ones without being derived from them, and their Latin twins.
LOOK_ALIKES = dict(
    zip(
        "АВЕКМНОРСТУХІЈЅԌԚԜҮҺаеорсухіјѕԁԛԝһӏүгкмптьвн"  # Cyrillic
        "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβγεικνορτυχωη"  # Greek
        "ՕՍԼօոսհցք"  # Armenian
        "ɑɡıɪʟʏɩøØđĐłŁħŧ",  # Latin letters of their own
        "ABEKMHOPCTYXIJSGQWYhaeopcyxijsdqwhlyrkmntbbh"
        "ABEZHIKMNOPTYXabyeikvoptuxwn"
        "OULonuhgf"
        "agiiLYioOdDlLht",
    )
)
# Signs that look like the punctuation of identifiers.
SIGNS = {"﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", " ": " ", " ": " "}
INVISIBLE = "­​‌‍⁠﻿"

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}


def _twins() -> dict[str, str]:
    """Characters beyond ASCII and the one character they stand for.

    Unicode itself derives most of them from a Latin letter or a digit: full-width and
    mathematical letters, letters with accents, the digits of all scripts.
    """
    table = {**LOOK_ALIKES, **SIGNS}
    table |= {chr(code): chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}  # full-width forms of ASCII
    for code in range(0x80, 0x20000):
        kind = unicodedata.category(chr(code))
        if kind == "Nd":
            table.setdefault(chr(code), str(unicodedata.digit(chr(code))))
        elif kind[0] == "L" and unicodedata.decomposition(chr(code)):
            plain = [c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)]
            if len(plain) == 1 and (plain[0].isascii() or plain[0] in LOOK_ALIKES):
                table.setdefault(chr(code), LOOK_ALIKES.get(plain[0], plain[0]))
    return table


TWINS = _twins()
BEYOND_ASCII = re.compile(r"[^\x00-\x7F]")
UNSEEN = re.compile(f"[{INVISIBLE}]")

WORD = "|".join(DIGIT_WORDS)
ITEM = rf"(?:(?:{WORD})(?![A-Za-z])|[0-9]++)"
SPELLED = re.compile(rf"\b(?:plus[ -])?{ITEM}(?:(?:[ -]| dot | point |, (?=[A-Za-z]))?{ITEM})++", re.IGNORECASE)
SPELLED_PART = re.compile(rf"{WORD}|[0-9]|plus|dot|point", re.IGNORECASE)
DIGIT_WORD_SIGNS = [mark for word in DIGIT_WORDS for mark in (f" {word} ", f"{word}-", f"{word},")]
DIGIT_DOT = re.compile("[0-9] dot [0-9]", re.IGNORECASE)
SPELLED_LEAST = 4  # shorter runs of digit words are prose, such as "one two three"

# Letters written for digits, in a run that also holds digits.
DIGIT_LETTERS = str.maketrans("OoIl", "0011")
MIXED_SIGN = re.compile("[0-9][OoIl]|[OoIl][0-9]")
MIXED = re.compile(r"(?<![A-Za-z0-9])(?=[OoIl]*[0-9])[0-9OoIl]{2,}+(?![A-Za-z0-9])")

BRACKETED = re.compile(r"[\[({<][ ]?(?:(?P<at>at|@)|dot|\.)[ ]?[\])}>]", re.IGNORECASE)
NAME = r"[A-Za-z0-9_%+-]++"
AT = re.compile(r" at |@", re.IGNORECASE)
BEFORE_AT = re.compile(rf"(?<![A-Za-z0-9._%+-]){NAME}(?:(?:\.| dot ){NAME})*+$", re.IGNORECASE)
AFTER_AT = re.compile(rf"(?!(?:the|an?|this|that) ){NAME}(?:(?:\.| dot ){NAME})++", re.IGNORECASE)
DOT = re.compile(" dot ", re.IGNORECASE)
TOP_DOMAIN = re.compile(r"\.[A-Za-z][A-Za-z0-9-]+$")
# Names that are no plain word. Short numbers are times, years or prices.
NO_WORD = re.compile(r" dot |[A-Za-z].*[0-9._+-]|[0-9._+-].*[A-Za-z]|[0-9]{5}", re.IGNORECASE)
LONGEST_NAME, LONGEST_HOST = 64, 255  # the most characters that mail allows


class Edited:
    """A text after replacements, with the way back to positions in the text before."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, self.starts, self.sources, done = [], [], [], 0
        lengths = []
        for start, end, new in edits:
            for a, b, part, fixed in ((done, start, text[done:start], False), (start, end, new, True)):
                parts.append(part)
                lengths.append(len(part))
                self.sources.append((a, b, fixed))
            done = end
        parts.append(text[done:])
        self.sources.append((done, len(text), False))
        self.starts = [0, *accumulate(lengths)]
        self.text = "".join(parts)

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a non-empty span: whole replacements, single characters elsewhere."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, fixed = self.sources[first]
        _, b, last_fixed = self.sources[last]
        return (
            a if fixed else a + start - self.starts[first],
            b if last_fixed else self.sources[last][0] + end - self.starts[last],
        )


def look_alikes_undone(text: str) -> str:
    """The text with look-alike characters as ASCII; all positions stay."""
    return text if text.isascii() else BEYOND_ASCII.sub(lambda m: TWINS.get(m[0], m[0]), text)


def without_invisible(text: str) -> list[tuple[int, int, str]]:
    """Edits that drop invisible characters."""
    return [] if text.isascii() else [(*m.span(), "") for m in UNSEEN.finditer(text)]


def plain_letters(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn letters among digits into the digits they look like."""
    if not MIXED_SIGN.search(text):
        return []
    return [(*m.span(), m[0].translate(DIGIT_LETTERS)) for m in MIXED.finditer(text) if not m[0].isdigit()]


def plain_digits(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn runs of digits that are spelled out, all or some, into digits."""
    lower = text.lower()
    if not any(sign in lower for sign in DIGIT_WORD_SIGNS) and not DIGIT_DOT.search(text):
        return []
    edits = []
    for m in SPELLED.finditer(text):
        parts = [p.lower() for p in SPELLED_PART.findall(m[0])]
        signs = {"plus": "+", "dot": ".", "point": "."}
        digits = sum(p not in signs for p in parts)
        if digits >= SPELLED_LEAST and any(p in DIGIT_WORDS or p in ("dot", "point") for p in parts):
            new = "".join(DIGIT_WORDS.get(p) or signs.get(p, p) for p in parts)
            edits.append((m.start(), m.end(), new))
    return edits


def plain_brackets(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn "(at)" and "[dot]" into the signs."""
    edits = []
    done = 0
    if any(sign in text for sign in "([{<"):
        for m in BRACKETED.finditer(text):
            start, end = m.span()
            while start > done and text[start - 1] == " ":
                start -= 1
            while end < len(text) and text[end] == " ":
                end += 1
            edits.append((start, end, "@" if m["at"] else "."))
            done = end
    return edits


def plain_addresses(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn "name at host dot com", "first.last at host.com" and "first dot last@host.com" into addresses."""
    edits = []
    done = 0
    for at in AT.finditer(text):
        host = AFTER_AT.match(text, at.end(), at.end() + LONGEST_HOST)
        if not host:
            continue
        spelled = DOT.search(host[0])
        if not spelled and not TOP_DOMAIN.search(host[0]):
            continue
        first = max(done, at.start() - LONGEST_NAME)
        name = BEFORE_AT.search(text[first : at.start()])
        unlike_words = DOT if at[0] == "@" else NO_WORD
        if name and (spelled or unlike_words.search(name[0])):  # "look at example.com" is prose
            start = first + name.start()
            edits += [(m.start(), m.end(), ".") for m in DOT.finditer(text, start, at.start())]
            edits += [(*at.span(), "@")] if at[0] != "@" else []
            edits += [(m.start(), m.end(), ".") for m in DOT.finditer(text, *host.span())]
            done = host.end()
    return edits


TRANSDUCERS = (without_invisible, plain_letters, plain_digits, plain_brackets, plain_addresses)


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers as written: by kind in the order of ``KINDS``, then by position, none overlapping its own kind."""
    spans: list[Span] = []
    if "@" in text:
        done = 0
        for m in EMAIL_DOMAIN.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                spans.append(("email", start, m.end()))
                done = m.end()
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that appear only once disguises are undone, at their source positions.

    What lies inside an identifier as written is left out; what reaches beyond it stays.
    """
    steps = []
    now = folded = look_alikes_undone(text)
    for transducer in TRANSDUCERS:
        if edits := transducer(now):
            steps.append(Edited(now, edits))
            now = steps[-1].text
    if not steps and folded == text:
        return []
    found = []
    for kind, start, end in find_plain(now):
        for step in reversed(steps):
            start, end = step.back(start, end)
        if not any(k == kind and a <= start and end <= b for k, a, b in plain):
            found.append((kind, start, end))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(identifiers as written, those and the disguised ones in the same order)."""
    plain = find_plain(text)
    hidden = find_disguised(text, plain)
    return plain, sorted(plain + hidden, key=lambda s: (KINDS.index(s[0]), s[1])) if hidden else plain


def listed(spans: list[Span]) -> str:
    return ",".join([f"{kind}:{start}:{end}" for kind, start, end in spans])


def redacted(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets; overlapping finds become one."""
    spans = sorted(all_spans(text)[1], key=lambda s: (s[1], -s[2]))
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every whole text, one row per row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` describe the
    identifiers as written; ``spans`` lists these and the disguised ones as
    ``kind:start:end`` in code points, end exclusive. A null text is an empty one
    and has none.
    """

    def run(texts: list[str]) -> list:
        both = [all_spans(text) for text in texts]
        counts = [[sum(s[0] == kind for s in plain) for plain, _ in both] for kind in KINDS]
        return [
            *(pa.array(c, pa.int64()) for c in counts),
            pa.array([hashlib.sha256(listed(plain).encode()).hexdigest() for plain, _ in both], pa.string()),
            pa.array([listed(spans) for _, spans in both], pa.string()),
        ]

    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_texts(docs, id_col, text_col, f"{columns}, base_sha256 string, spans string", run)


def redact(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with each identifier in its texts replaced by its kind in brackets.

    Texts without personal data, null ones included, stay as they are. If there is a
    column ``length_col``, it gets the length of each changed text.
    """

    def run(texts: list[str]) -> list:
        return [pa.array([new if (new := redacted(t)) != t else None for t in texts], pa.string())]

    redacted_col = free_name(docs, "redacted")
    rows = append_columns(docs, text_col, f"{redacted_col} string", run)
    changed = F.col(redacted_col).isNotNull()
    new = {text_col: F.coalesce(redacted_col, text_col)}
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        new[length_col] = F.when(changed, F.char_length(redacted_col).cast(kind)).otherwise(F.col(length_col))
    return rows.withColumns(new).drop(redacted_col)
