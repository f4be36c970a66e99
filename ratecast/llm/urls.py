"""URL filter: host and path rules, and a logistic regression on character n-grams for the rest.

The regression sees hashed character n-grams of the host and the path, so it
recognises parts of names (``casino``, ``pills``) on hosts it never saw.  It is
trained on a small table of labelled URLs.  Kinds of host that this table does
not have are mostly missed: for these, pass a table of your own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS = 1 << 16
LENGTHS = (3, 4, 5)

#: Words that are typical for hosts of kinds that a text corpus should leave out.
UNWANTED = {
    "gambling": "casino roulette poker jackpot slots betting bets bingo lottery blackjack wager gambling",
    "adult": "porn adult sexchat xxx escort webcam nude erotic milf fetish swingers hookup",
    "medicines": "viagra pharmacy pills steroids slimming cialis painkillers prescription tablets xanax botox weightloss",
    "adverts": "adserver ads tracker tracking popunder clicks affiliate banner adnetwork sponsored pixel retarget",
    "spam": "spam seo backlinks linkfarm bulkmail contentfarm doorway followers spinner traffic autoblog keywords",
    "money": "payday loans replica cryptodoubler getrich prizes giveaway luxuryoutlet forex phonewinner cashback investnow",
}
#: Words of ordinary hosts.
WANTED = """
news gardening library encyclopedia software weather university museum recipes bicycles hospital science travel school history writer
music population parliament chess birds astronomy books knitting hiking railways philosophy carpenter orchestra languages essex
downloads alphabet winter ecology freedom bakery rivers clock harbour teachers roads physics poetry village cinema letters farmers
mountain painting grammar kitchen archive forest engineer climate football genealogy
""".split()
#: Words that stand beside either kind, and paths, so that neither speaks for a verdict.
BESIDE = "online my best city world daily club center green star top now one home land plus zone point net hub".split()
PATHS = "en/530 de/12 fr/8.html es/77/ order play/12 en/4#top live/9 de/6?page=2 gallery".split()


def training_urls(without: str | None = None) -> list[tuple[str, int]]:
    """(url, label) of URLs made up from the words, label 1 for unwanted ones; one kind can be left out."""
    words = [(w, 1) for kind, text in UNWANTED.items() if kind != without for w in text.split()] + [(w, 0) for w in WANTED]
    out = []
    for k, (word, label) in enumerate(words):
        near = [BESIDE[(7 * k + 3 * j) % len(BESIDE)] for j in range(4)]
        for j, host in enumerate((word, f"www.{word}{near[0]}", f"{near[1]}-{word}", f"m.{word}-{near[2]}", f"blog.{near[3]}{word}")):
            out.append((f"https://{host}.test/{PATHS[(3 * k + j) % len(PATHS)]}", label))
    return out


def host_of(url: Column) -> Column:
    """Lower-case host: from the first ``://`` to the next ``/``, ``?`` or ``#``; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path as written, without query and fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does.

    A rule ``host/path`` fits the host and its subdomains where the URL's path begins with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        suffix, _, start = name.partition("/")
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def ngram_buckets(host: str, path: str) -> np.ndarray:
    """Hash buckets of the different character n-grams; those of host and path are kept apart."""
    grams = {f"{side}{text[k:k + n]}" for side, text in (("h", f".{host}."), ("p", path.lower()))
             for n in LENGTHS for k in range(len(text) - n + 1)}
    return np.array([zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in sorted(grams)], dtype=np.int64)


def split_url(url: str) -> tuple[str, str]:
    host, _, path = url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
    return host.lower(), "/" + path


def fit_url_filter(labelled: list[tuple[str, int]], ridge: float = 0.01, steps: int = 1500, share: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights per bucket and intercept of a ridge logistic regression, by gradient steps on the labelled URLs.

    ``share`` is the share of unwanted URLs to expect where the filter is used; the training table has many more.
    """
    rows = [ngram_buckets(*split_url(url)) for url, _ in labelled]
    grams, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    row, scale = np.repeat(np.arange(len(rows)), sizes), 1 / np.sqrt(sizes)
    label = np.array([y for _, y in labelled], dtype=float)
    weights, intercept = np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        score = np.bincount(row, weights[grams], len(rows)) * scale + intercept
        gap = (label - 1 / (1 + np.exp(-score))) / len(rows)
        weights += 30 * (np.bincount(grams, (gap * scale)[row], BUCKETS) - ridge / len(rows) * weights)
        intercept += gap.sum()
    trained = (label.sum() + 1) / (len(label) + 2)
    return weights, float(intercept + np.log(share / (1 - share)) - np.log(trained / (1 - trained)))


def unwanted(host: Column, path: Column, labelled: list[tuple[str, int]] | None = None) -> Column:
    """Probability that a URL is unwanted; an empty one has that of the intercept."""
    weights, intercept = fit_url_filter(labelled or training_urls())
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            out = []
            for h, p in zip(hosts.to_pylist(), paths.to_pylist()):
                r = ngram_buckets(h or "", p or "")
                out.append(weights[r].sum() / np.sqrt(max(1, len(r))) + intercept)
            yield pa.array(1 / (1 + np.exp(-np.array(out, dtype=float))))

    return score(host, path)
