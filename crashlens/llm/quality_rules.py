"""Keeping or rejecting texts by statistics and a learned decision list.

Fixed limits reject very short and very repetitive texts. The rest is judged by
an ordered list of rules, learned from labelled texts by sequential covering: a
rule grows by adding the threshold that sharpens it most, loses the conditions that
do not hold up on texts it has not seen, and takes the texts it covers with it.
The list is applied as one Spark conditional expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import append_columns, map_texts, written

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines")
COUNT_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words in repeated three-word windows

# What the learned rules look at: each a ratio of two counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "upper_case": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def statistics(texts: list[str]) -> list[pa.Array]:
    """The ``COUNTS`` of each text."""
    return [pa.array(c, pa.int64()) for c in zip(*map(_counts, texts))]


def _counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()  # at ASCII white space
    of = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    total = lambda characters: int(of[list(characters)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - total(WHITE_SPACE),
        total(SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        total(UPPER),
        total(DIGITS),
        total(MARKS),
        len(lines),
    )


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    hit = np.fromiter((times[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= hit
    return int(covered.sum())


@dataclass(frozen=True)
class Condition:
    """A ratio at most, or above, a threshold."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.ratio] > self.threshold) == self.above

    def column(self, prefix: str) -> Column:
        value = ratio_column(self.ratio, prefix)
        return value > self.threshold if self.above else value <= self.threshold


def ratio_column(name: str, prefix: str = "") -> Column:
    part, whole = RATIOS[name]
    return F.col(prefix + part) / F.greatest(F.col(prefix + whole), F.lit(1))


def _all_hold(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, dtype=bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def grow(values: dict[str, np.ndarray], bad: np.ndarray, most_conditions: int) -> list[Condition]:
    """Add the condition with the largest information gain until only bad texts are covered."""
    rule: list[Condition] = []
    held = np.ones(len(bad), dtype=bool)
    while len(rule) < most_conditions and (held & ~bad).any():
        share = np.log2((held & bad).sum() / held.sum())
        best, gain = None, 0.0
        for name, value in values.items():
            levels = np.unique(np.quantile(value[held], np.linspace(0, 1, 51)))
            for threshold in (levels[1:] + levels[:-1]) / 2:
                for above in (True, False):
                    now = held & ((value > threshold) == above)
                    hits = (now & bad).sum()
                    if hits and (g := hits * (np.log2(hits / now.sum()) - share)) > gain:
                        best, gain = Condition(name, above, float(threshold)), g
        if best is None:
            break
        rule.append(best)
        held &= best.holds(values)
    return rule


def prune(rule: list[Condition], values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[list[Condition], float]:
    """The beginning of the rule with the best worth on unseen texts, and its precision there."""
    best, worth, precision = rule, -1.0, 0.0
    for size in range(len(rule), 0, -1):
        held = _all_hold(rule[:size], values, len(bad))
        hits, covered = int((held & bad).sum()), int(held.sum())
        if covered and (w := (2 * hits - covered) / covered) >= worth:
            best, worth, precision = rule[:size], w, hits / covered
    return best, precision


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4, precision: float = 0.9
) -> list[list[Condition]]:
    """Rules that reject, in order. None if there are no bad or no good texts to learn from."""
    rules: list[list[Condition]] = []
    third = np.arange(len(bad)) % 3 == 0
    while len(rules) < most_rules and (bad & ~third).any() and not bad.all():
        part = lambda mask: ({k: v[mask] for k, v in values.items()}, bad[mask])
        rule, held_up = prune(grow(*part(~third), most_conditions), *part(third))
        if not rule or held_up < precision:
            break
        rules.append(rule)
        left = ~_all_hold(rule, values, len(bad))
        values, bad, third = {k: v[left] for k, v in values.items()}, bad[left], third[left]
    return rules


def base_failed(prefix: str = "") -> Column:
    words, repeated = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)


def verdict(rules: list[list[Condition]], prefix: str = "") -> Column:
    """The whole list as one conditional expression: true keeps a text."""
    out = F.when(base_failed(prefix), False)
    for rule in rules:
        condition = F.lit(True)
        for part in rule:
            condition &= part.column(prefix)
        out = out.when(condition, False)
    return out.otherwise(True)


def rules_from_labels(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", sample: int = 20_000) -> list:
    """Learn the list from ``labels`` (id, ``quality`` 1 or 0) on at most ``sample`` labelled texts.

    Texts that the fixed limits reject teach nothing. The sample is the same in every
    run: the texts with the smallest hashes of their ids.
    """
    known = labels.where("quality IS NOT NULL").select(F.col(id_col).alias("_id"), "quality")
    labelled = (
        counts.where(~base_failed())
        .join(known, F.col(id_col) == F.col("_id"))
        .select(F.xxhash64("_id").alias("order"), (F.col("quality") == 0).alias("bad"), *[ratio_column(r).alias(r) for r in RATIOS])
    )
    # Hashes are spread evenly: a tenth more than the sample lies below this one, and only those are sorted.
    share = min(1.0, 1.1 * sample / max(labelled.count(), 1))
    low = labelled.where(F.col("order") <= int((share - 0.5) * (2**64 - 2**12)))
    rows = written(low.orderBy("order", "bad", *RATIOS).limit(sample), "labelled").collect()
    rows.sort(key=lambda row: (row.order, row.bad, *(row[name] for name in RATIOS)))
    values = {name: np.array([row[name] for row in rows], dtype=float) for name in RATIOS}
    return learn_rules(values, np.array([row.bad for row in rows], dtype=bool))


def judge(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000
) -> DataFrame:
    """The statistics, ``base_failed`` and ``kept`` of every text, one row per row of ``docs``.

    A null text counts as empty and fails for having too few words. Without usable
    labels only the fixed limits apply.
    """
    counts = written(map_texts(docs, id_col, text_col, COUNT_SCHEMA, statistics), "statistics")
    rules = rules_from_labels(counts, labels, id_col, sample)
    return counts.select(id_col, *COUNTS, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_good(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns."""
    counts = written(map_texts(docs, id_col, text_col, COUNT_SCHEMA, statistics), "statistics")
    rules = rules_from_labels(counts, labels, id_col, sample)
    prefix = "statistic_"
    while any(column.lower().startswith(prefix) for column in docs.columns):
        prefix += "_"
    schema = ", ".join(f"{prefix}{name} long" for name in COUNTS)
    judged = append_columns(docs, text_col, schema, statistics).where(verdict(rules, prefix))
    return judged.select(*[F.col(f"`{c}`") for c in docs.columns])
