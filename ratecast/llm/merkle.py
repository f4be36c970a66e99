"""Document fingerprints as Merkle trees over lines and phrases.

A text's lines are its sections.  Each is cut into phrases of up to five
words that end where a sentence ends.  Phrases are hashed, a section's hash
covers the hashes of its phrases, and the root covers those of the sections.
So equal roots mean equal texts, and where two texts differ, the sections and
phrases with other hashes show where.

A fingerprint is a string: the root, then for each section a slash, its hash
and its phrases, each after a dot (``root/section.phrase.phrase/section.phrase``).
White space belongs to the phrase before which it stands, so it counts too.

Everything here is a column expression: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space, up to four words that do not end a sentence, and one more word.
PHRASE = r"(?s)(?=.)\s*(?:[^\s.!?]+\s+){0,4}\S*"


def digits(hashed: Column, n: int) -> Column:
    """The last ``n`` hexadecimal digits of a 64-bit hash."""
    return F.right(F.lpad(F.lower(F.hex(hashed)), 16, "0"), F.lit(n))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null has that of an empty text."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    sections = F.transform(lines, lambda line: F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p)))
    # A struct in a one-element array keeps the sections from being worked out anew for each use.
    tree = F.transform(F.array(sections), lambda s: F.concat(
        digits(F.xxhash64(F.transform(s, lambda phrases: F.xxhash64(phrases))), 16),
        F.array_join(F.transform(s, lambda phrases: F.concat(
            F.lit("/"), digits(F.xxhash64(phrases), 8),
            F.array_join(F.transform(phrases, lambda p: F.concat(F.lit("."), digits(p, 6))), ""))), "")))
    return tree[0]


def root(fingerprint: Column) -> Column:
    return F.left(fingerprint, F.lit(16))


def phrases(fingerprint: Column) -> Column:
    """The phrase hashes of all sections in order."""
    return F.slice(F.split(F.regexp_replace(fingerprint, "/[^./]*", ""), "[.]"), 2, 1 << 30)


def differing_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections of ``a`` that ``b`` does not have; no other line was edited."""
    def sections(x: Column) -> Column:
        return F.transform(F.slice(F.split(x, "/"), 2, 1 << 30), lambda s: F.substring_index(s, ".", 1))

    other = sections(b)
    numbered = F.transform(sections(a), lambda s, k: F.when(~F.array_contains(other, s), k))
    return F.when(root(a) == root(b), F.array().cast("array<int>")).otherwise(F.filter(numbered, lambda k: k.isNotNull()))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from 0 (nothing) to 1 (everything).

    Either the share of phrases that stand at the same place in both, which
    suits edits in place and texts that repeat themselves, or the share of
    different phrases that both have, which suits moved and inserted
    passages, whichever is higher.
    """
    pair = F.struct(phrases(a).alias("a"), phrases(b).alias("b"))

    def compared(p: Column) -> Column:
        placed = F.size(F.filter(F.zip_with(p["a"], p["b"], lambda x, y: x == y), lambda same: same))
        return F.greatest(placed / F.greatest(F.size(p["a"]), F.size(p["b"]), F.lit(1)),
                          F.size(F.array_intersect(p["a"], p["b"])) / F.greatest(F.size(F.array_union(p["a"], p["b"])), F.lit(1)))

    return F.when(root(a) == root(b), F.lit(1.0)).otherwise(F.transform(F.array(pair), compared)[0])
