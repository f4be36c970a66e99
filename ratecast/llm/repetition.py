"""Quality rules on repetition: how many characters lie inside repeated word sequences and lines.

Texts that repeat themselves (menus, logs, keyword lists, generated filler)
have many of their characters in n-grams that occurred before.  Word hashes
are combined into n-gram hashes of growing length, each from the one before
it, and repeated values are found by sorting.  A text without repeats of one
length has none of a longer one, so most texts need a single sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\r\x0b\x0c"
STATS = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                   ("n_repeat_words", pa.int64()), ("line_share", pa.float64()), ("gram_excess", pa.float64())])


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest share of a text's characters that may lie in repeated lines and in repeated n-grams."""

    lines: float = 0.20
    #: By words in the n-gram: the limits that Rae et al. (2021) use for web text.
    grams: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of these are not the first occurrence."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, any_of = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
    again[order[1:][same]] = True
    any_of[order[1:][same]] = True
    any_of[order[:-1][same]] = True
    return any_of, again


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Words inside the sequences of ``length`` words that begin at the marked starts."""
    edge = np.zeros(words + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(text: str | None, limits: RepetitionLimits, window: int = 3) -> dict:
    """Repetition figures of a whole text.

    ``gram_excess`` is the largest ratio of a measured share to its limit
    over the n-gram lengths; above 1 the text breaks a rule.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    chars = np.fromiter(map(len, words if text.isascii() else (w.decode("utf-8") for w in words)), np.int64, n)
    total = int(chars.sum())
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    seen: set[str] = set()
    doubled = [line for line in lines if line in seen or seen.add(line)]
    out = {"n_words": n, "word_chars": total, "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(doubled),
           "n_repeat_words": 0, "line_share": sum(map(len, doubled)) / max(1, len(text)), "gram_excess": 0.0}
    if n < window:
        return out
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    rolling, length = ids, 1
    for size in [window, *sorted(limits.grams)]:
        if n < size:
            break
        while length < size:
            rolling = rolling[:-1] * BASE + ids[length:]
            length += 1
        any_of, again = repeats(rolling)
        if not again.any():
            break
        if size == window:
            out["n_repeat_words"] = int(covered(any_of, size, n).sum())
        if size in limits.grams:
            share = chars[covered(again, size, n)].sum() / total
            out["gram_excess"] = max(out["gram_excess"], float(share / limits.grams[size]))
    return out


def repetition(text: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Struct of repetition figures per text; null and empty texts have zeros."""

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "line_share double, gram_excess double")
    def figures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([measure(t.as_py(), limits) for t in texts], STATS)

    return figures(text)


def repeats_too_much(figures: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a text breaks a repetition rule."""
    return (figures["line_share"] > limits.lines) | (figures["gram_excess"] > 1)
