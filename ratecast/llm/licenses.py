"""License notices in documents, recognised by conditional compression.

A block of text that repeats a known notice takes almost no space when the
notice is given to the compressor as a dictionary.  Each known notice is laid
where it fits best in a document that speaks of licensing, wherever in a
sentence that is.  Where several fit, the block is compressed with each; the
notice that saves most wins, and the winner is confirmed word by word.  The
differences that remain are reported, so a changed version number or an added
exception is seen.  Whole license texts and file headers are in ``license_texts``.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names of licenses as sentences give them ("licensed under the ..."), by license identifier.
NAMES = {
    "Apache": ["Apache License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache 2 License", "Apache-2.0"],
    "MIT": ["MIT License", "Expat License", "MIT"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MPL": ["Mozilla Public License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "ISC": ["ISC License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL 2.0", "EPL-2.0"],
    "BSL-1.0": ["Boost Software License", "Boost Software License 1.0", "Boost Software License, Version 1.0", "BSL-1.0"],
    "CC-BY": ["CC BY", "CC-BY", "Creative Commons Attribution"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0-1.0", "Creative Commons Zero 1.0"],
}
for _id, _short, _long, _versions in [("GPL", "GPL", "General", ("2", "3")), ("LGPL", "LGPL", "Lesser General", ("2.1", "3")),
                                      ("AGPL", "AGPL", "Affero General", ("3",))]:
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        NAMES[f"{_id}-{_full}"] = [
            f"GNU {_long} Public License, version {_v}", f"GNU {_long} Public License v{_v}", f"version {_v} of the GNU {_long} Public License",
            f"GNU {_short} version {_v}", f"{_short} version {_v}", f"{_short} v{_v}", f"{_short}v{_v}",
            f"{_id}-{_full}", f"{_id}-{_full}-only", f"{_id}-{_full}-or-later"]
for _id, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    NAMES[f"CC-{_id}-4.0"] = [f"CC {_id} 4.0", f"CC-{_id} 4.0", f"CC-{_id}-4.0", f"Creative Commons {_long} 4.0"]

#: Openings of license texts and file headers, for copies that stop early, by license identifier.
NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Documents without any of these are not searched.
MARKERS = re.compile(r"licen[sc]|permission is hereby|redistribut|free software|(?:released|available|distributed|published|"
                     r"provided|shared) under|gpl|\bcc0\b|\bcc[ -]by\b", re.I)
#: A statement starts after a line break or the end of a sentence.
STARTS = re.compile(r"\n|[.!?;]\s+")
#: What makes the name of a license a notice, when it stands before the name in its sentence.
DECLARES = re.compile(r"(?<!\bnot )(?:\bunder\b|\blicen[sc]ed\b)|\blicen[sc]es?(?:-identifier)?(?:\s*[:=]|\s+is\b|\s*\n)", re.I)
#: What follows in the same sentence and changes the license, and later sentences that still speak of its terms.
CHANGES = re.compile(r"^\W*(?:version\s+|v\.?\s*)?\d|\bexcept|\bconditions?\b|\bprovided that\b|\bor (?:any )?later\b|\bonly\b|"
                     r"\brestrict|\bnot\b", re.I)
TERMS = re.compile(r"\bexceptions?\b|\bconditions?\b|\bpermission\b|\b(?:the|this) (?:software|licen[sc]e)\b|\blicensor\b", re.I)
SENTENCE = re.compile(r"[.!?;]\s+(?=[^\W\d_a-z])")
#: Words that may differ in a name, besides those with digits; another word makes another license.
LOOSE = {"license", "licence", "version", "v", "the", "gnu", "gpl", "lgpl", "agpl", "public", "software", "international"}
MARKS = ".,;:()\"'“”‘’*#/<>[]`|=_-"
TYPE = "array<struct<license:string, at:int, saved:double, changes:array<string>>>"
KIND = pa.list_(pa.struct([("license", pa.string()), ("at", pa.int32()), ("saved", pa.float64()), ("changes", pa.list_(pa.string()))]))


class Notice(NamedTuple):
    license: str
    words: list[str]
    needed: set[str]         # words that must stand in the document
    is_name: bool
    codes: np.ndarray        # numbers of the words
    compressor: zstandard.ZstdCompressor


class Fit(NamedTuple):
    changes: int
    start: int
    end: int
    notice: Notice


def wording(text: str) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (word.strip(MARKS) for word in text.lower().split()) if w]


def is_loose(word: str) -> bool:
    return word in LOOSE or word[-1].isdigit() and word.lstrip("v")[0].isdigit()


def whole_notices() -> Iterator[tuple[str, str]]:
    """License texts and file headers; a text with an appendix also without it."""
    for file in sorted(files("ratecast.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").removesuffix(".header"), file.read_text(encoding="utf-8")
        yield name, text
        terms, end, appendix = text.partition("END OF TERMS AND CONDITIONS")
        if appendix:
            yield name, terms + end


@lru_cache(1)
def known_notices() -> tuple[zstandard.ZstdCompressor, list[Notice], dict[str, int]]:
    """Compressor without a dictionary, all notices, and a number for each of their words."""
    options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    known = [(k, wording(n), True) for k, names in NAMES.items() for n in names]
    known += [(k, wording(n), False) for k, n in [*NOTICES, *whole_notices()]]
    numbers = {w: k for k, w in enumerate(sorted({w for _, words, _ in known for w in words}), 1)}
    notices = []
    for name, words, is_name in known:
        # The compressor takes dictionaries from 8 bytes on.
        raw = zstandard.ZstdCompressionDict(" ".join(words).rjust(8).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        needed = {w for w in words if not is_loose(w)} or set(words) if is_name else set()
        notices.append(Notice(name, words, needed, is_name, np.array([numbers[w] for w in words]),
                              zstandard.ZstdCompressor(dict_data=raw, **options)))
    return zstandard.ZstdCompressor(**options), notices, numbers


def triples(codes: np.ndarray) -> np.ndarray:
    """One number for every three words in a row."""
    return (codes[:-2] << 40) + (codes[1:-1] << 20) + codes[2:]


def best_fits(notice: np.ndarray, words: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """Places (changes, start, end) where a notice stands with at most so many words replaced, left out or added.

    Edit distance of the whole notice to any stretch of the words.  A cell
    holds the changes in its upper half and the start in its lower half, so one
    minimum settles both.  Among equals the longest stretch is taken.
    """
    one, place = 1 << 32, np.arange(len(words) + 1, dtype=np.int64)
    cells, along = place, place * one
    for word in notice:
        after = cells + one
        np.minimum(after[1:], cells[:-1] + one * (words != word), out=after[1:])
        cells = np.minimum.accumulate(after - along) + along
    changes, start = cells >> 32, cells & (one - 1)
    ends = np.flatnonzero(changes <= most)[::-1]
    out, free = [], np.ones(len(words), dtype=bool)
    for end in ends[np.argsort(changes[ends], kind="stable")].tolist():
        if free[start[end]:end].all():
            free[start[end]:end] = False
            out.append((int(changes[end]), int(start[end]), end))
    return out


def differences(notice: list[str], words: list[str]) -> tuple[int, int, list[str]]:
    """Number of changes, a replaced word counting once, of the notice's words not found, and the words left out (-) and added (+)."""
    count, lost, out = 0, 0, []
    for kind, a, b, c, d in difflib.SequenceMatcher(None, notice, words).get_opcodes():
        if kind != "equal":
            count, lost = count + max(b - a, d - c), lost + b - a
            out += [f"- {w}" for w in notice[a:b]] + [f"+ {w}" for w in words[c:d]]
    return count, lost, out


def find_notices(text: str | None, tolerance: float = 0.15) -> list[dict]:
    """Notices of a whole text in order: license, character where the statement begins, share of bytes saved, word changes.

    A notice counts if its words stand in the text but for a share of
    ``tolerance`` at most, whatever is added between them; in the name of a
    license one word like the version may differ.  Terms added behind a notice
    belong to its block.  Equal savings go to the notice with fewer changes, then to
    the longer one.
    """
    text = text or ""
    if not MARKERS.search(text):
        return []
    plain, known, numbers = known_notices()
    found = [(m.start(), m[0], w) for m in re.finditer(r"\S+", text) if (w := m[0].lower().strip(MARKS))]
    at, written, words = [a for a, _, _ in found], [m for _, m, _ in found], [w for _, _, w in found]
    starts = [0, *(m.end() for m in STARTS.finditer(text))]
    sentences, declaring = [m.end() for m in SENTENCE.finditer(text)], [m.span() for m in DECLARES.finditer(text)]
    present, coded = set(words), np.array([numbers.get(w, 0) for w in words], dtype=np.int64)
    runs = np.unique(triples(coded))

    def declared(start: int) -> int | None:
        """Character of the word that makes the name at a place a notice."""
        k = bisect_left(sentences, at[start]) - 1
        first = bisect_left(declaring, (sentences[k] if k >= 0 else 0, 0))
        return declaring[first][0] if first < len(declaring) and declaring[first][1] <= at[start] else None

    def block_end(end: int) -> int:
        """Word up to which added terms go on behind a notice, at most to the next one."""
        k = bisect_left(fits, end, key=lambda f: f.start)
        stop = fits[k].start if k < len(fits) else len(words)
        limit, here = at[stop] if stop < len(words) else len(text), at[end - 1] + len(written[end - 1])
        if not STARTS.match(text, here - 1) and not STARTS.match(text, here):
            match = STARTS.search(text, here, limit)
            after = match.end() if match else limit
            if CHANGES.search(text[here:after]):
                end = bisect_left(at, after)
            here = after
        while here < limit:
            match = STARTS.search(text, here, limit)
            after = match.end() if match else limit
            if text[here:after].strip(MARKS + " \n\r\t"):
                if not TERMS.search(text[here:after]):
                    break
                end = bisect_left(at, after)
            here = after
        return end

    fits: list[Fit] = []
    for notice in known:
        size = len(notice.words)
        if not notice.needed <= present:
            continue
        if notice.is_name:
            most = int(size > 1)
        else:
            # A changed word breaks three runs of three, so a notice within the tolerance keeps more than a third of them.
            if 3 * np.isin(triples(notice.codes), runs).sum() < size - 2:
                continue
            most = size // 2
        for changes, start, end in best_fits(notice.codes, coded, most):
            _, lost, changed = differences(notice.words, words[start:end])
            if notice.is_name:
                # A name of one word can be a common word in small letters.
                if not all(is_loose(c[2:]) for c in changed) or declared(start) is None or (
                        end - start == 1 and not re.match(r"\W*[A-Z]{2}|\W*[A-Z]\w+-", written[start])):
                    continue
            elif lost > tolerance * size:
                continue
            fits.append(Fit(changes, start, end, notice))
    fits.sort(key=lambda f: f.start)
    groups, out, reach = [], [], 0
    for fit in fits:
        if fit.start >= reach:
            groups.append(near := [])
        near.append(fit)
        reach = max(reach, fit.end)
    while groups:
        if not (near := groups.pop()):
            continue
        lead = max(near, key=lambda f: (len(f.notice.words) - f.changes, -f.changes, -f.start))
        rivals = [f for f in near if f.start < lead.end and lead.start < f.end]
        groups.append([f for f in near if f.end <= lead.start or f.start >= lead.end])
        block = words[lead.start:block_end(lead.end)]
        raw = " ".join(block).encode("utf-8", "replace")
        size, ranked = len(plain.compress(raw)), []
        for fit in rivals:
            # A name within a license text is no rival of the text.
            if 2 * (fit.end - fit.start) >= lead.end - lead.start:
                count, _, changes = differences(fit.notice.words, block)
                saved = 1 - len(fit.notice.compressor.compress(raw)) / size
                ranked.append((saved, count, -len(fit.notice.words), fit.notice.license, changes))
        best = max(r[0] for r in ranked)
        saved, _, _, name, changes = min((r for r in ranked if r[0] >= best - 0.1), key=lambda r: r[1:4])
        begin = declared(lead.start) if lead.notice.is_name else at[lead.start]
        out.append((at[lead.start], {"license": name, "at": starts[bisect_right(starts, begin) - 1], "saved": saved, "changes": changes}))
    return [notice for _, notice in sorted(out, key=lambda o: o[0])]


def license_notices(text: Column) -> Column:
    """Array of notices per text; empty for null texts and texts without any."""

    @F.arrow_udf(TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find_notices(t.as_py()) for t in texts], KIND)

    return scan(text)
