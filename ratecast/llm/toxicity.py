"""Toxicity scores from a subsequence string kernel and a support vector machine.

Insults are often disguised: letters are spread out, doubled or padded with
symbols, or a stem carries an unseen ending.  The gap-weighted subsequence
kernel compares two words by the letter subsequences they share, each
discounted by the stretch it spans, so ``idiot``, ``id-iot`` and ``idxiot``
stay close.

Training.  A labelled text says only that some word of some sentence is
toxic, not which one.  Every text is therefore a bag of words: all words of
clean texts are negative examples, and in toxic texts the highest-scoring
words are the positive ones.  Choosing these witnesses and fitting the
machine alternate for a few rounds.  The kernel is approximated by Nyström
features over landmark words drawn from both classes.

Scoring.  The decision value of a word is a weighted sum of kernels with the
landmarks, and each kernel is a sum over shared subsequences.  Exchanging the
two sums gives one weight per subsequence (a table of 4 MB, whatever the size
of the corpus), which is what the tasks use.  A logistic curve over the three
most toxic words of the whole text and its length gives the probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.storage import limit_batches

LETTERS = 4            # letters in a subsequence
SPAN = 6               # longest stretch of a word that a subsequence covers
DECAY = 0.8            # discount for each letter of that stretch
WIDTH = 32             # longer words are scored in overlapping pieces of this width
START, END = 30, 31    # codes of the word boundaries; 1-26 are letters, 27-29 other scripts
OFFSETS = [(a, b, c) for a, b, c in combinations(range(1, SPAN), LETTERS - 1)]
CODES = bytes(c % 32 if 65 <= c < 123 else 27 + c % 3 if c >= 128 else 0 for c in range(256))
NOT_LETTERS = bytes(c for c in range(128) if c != 10 and not chr(c).isalpha())
ACCENTS = re.compile("[\u0300-\u036f]")
SPACED_LETTERS = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")


@dataclass(frozen=True)
class ToxicitySettings:
    """Bounds of the training sample and settings of the machine."""

    texts_per_class: int = 2000     # labelled texts of each class used for training
    chars_per_text: int = 50_000    # longer labelled texts are not used for training
    clean_words: int = 10_000       # distinct words of clean texts used as negatives
    landmarks: int = 300
    rounds: int = 4
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per letter subsequence, intercept, and the logistic curve over a text's evidence."""

    weights: np.ndarray
    intercept: float
    curve: np.ndarray

    def probability(self, found: list[list[float]]) -> np.ndarray:
        return logistic(np.hstack([np.array(found).reshape(-1, 4), np.ones((len(found), 1))]) @ self.curve)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def words_of(text: str | None) -> list[str]:
    """Lower-case words; a run of single spaced letters also counts as one word."""
    text = (text or "").lower()
    return text.split() + ["".join(run.split()) for run in SPACED_LETTERS.findall(text)]


def evidence(words: list[str], score: dict[str, float]) -> list[float]:
    """What the score of a text rests on: its three most toxic words, repeats included, and its length.

    Word scores are counted from -0.5, halfway between the classes and the clean side, and 0 below it.
    """
    found = sorted((s for w in words if (s := score[w] + 0.5) > 0), reverse=True)[:3]
    return found + [0.0] * (3 - len(found)) + [math.log1p(len(words))]


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of each word's pieces, one row a piece, and the word that each row belongs to.

    Accents, digits and symbols are removed; letters of other scripts share three codes.
    """
    joined = "\n".join(words)
    if not joined.isascii():
        joined = ACCENTS.sub("", unicodedata.normalize("NFKD", joined))
    pieces = joined.encode("utf-8", "replace").translate(CODES, NOT_LETTERS).replace(b"\0", bytes([END, 0, START]))
    pieces = (bytes([START]) + pieces + bytes([END])).split(b"\0")
    owner = np.arange(len(pieces))
    if max(map(len, pieces)) > WIDTH:
        cut = [[p[at:at + WIDTH] for at in range(0, max(1, len(p) - SPAN), WIDTH - SPAN)] for p in pieces]
        owner = np.repeat(owner, [len(c) for c in cut])
        pieces = [p for c in cut for p in c]
    table = np.array(pieces, dtype=f"S{WIDTH}").view(np.uint8).reshape(len(pieces), WIDTH)
    return table[:, :max(map(len, pieces))].astype(np.int32), owner


def subsequences(codes: np.ndarray):
    """For each gap pattern: its discount, the subsequence ids at every start, and which of them exist."""
    padded = np.pad(codes, ((0, 0), (0, SPAN)))
    n = codes.shape[1]
    first = padded[:, :n] << 15
    for a, b, c in OFFSETS:
        last = padded[:, c:c + n]
        ids = first | padded[:, a:a + n] << 10 | padded[:, b:b + n] << 5 | last
        yield DECAY ** (c + 1), ids, last > 0


def norms(codes: np.ndarray) -> np.ndarray:
    """Root of a word's kernel with itself, for words that repeat no subsequence."""
    length = (codes > 0).sum(axis=1)
    square = np.array([sum(DECAY ** (2 * c + 2) * max(0, n - c) for _, _, c in OFFSETS) for n in range(WIDTH + 1)])
    return np.sqrt(np.maximum(square[length], DECAY ** 8))


def word_scores(words: list[str], weights: np.ndarray, intercept: float) -> np.ndarray:
    """Decision value of each word: that of its highest piece."""
    out = np.full(len(words), -np.inf, dtype=np.float32)
    for at in range(0, len(words), 20_000):
        part = words[at:at + 20_000]
        codes, owner = letter_codes(part)
        total = np.zeros(len(codes), dtype=np.float32)
        for discount, ids, real in subsequences(codes):
            total += discount * (weights[ids] * real).sum(axis=1)
        np.maximum.at(out, at + owner, total / norms(codes) + intercept)
    return out


def kernel(codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Normalised subsequence kernel of words (rows) with landmarks (columns)."""
    found = [(discount, ids, real) for discount, ids, real in subsequences(landmarks)]
    known = np.unique(np.concatenate([ids[real] for _, ids, real in found]))
    place = np.full(1 << 20, -1, dtype=np.int32)
    place[known] = np.arange(len(known))
    table = np.zeros((len(known), len(landmarks)), dtype=np.float32)
    column = np.arange(len(landmarks))[:, None] + np.zeros(landmarks.shape[1], dtype=int)
    for discount, ids, real in found:
        np.add.at(table, (place[ids[real]], column[real]), discount)
    out = np.zeros((len(codes), len(landmarks)), dtype=np.float32)
    for discount, ids, real in subsequences(codes):
        at = np.where(real, place[ids], -1)
        for start in range(at.shape[1]):
            rows = np.flatnonzero(at[:, start] >= 0)
            out[rows] += discount * table[at[rows, start]]
    return out / norms(codes)[:, None] / norms(landmarks)[None, :]


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss and balanced classes, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    ridge = np.eye(x.shape[1]) / (penalty * 1000)
    ridge[-1, -1] = 1e-9
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ beta) < 1
        xa = x[active] * share[active][:, None]
        new = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta[:-1], float(beta[-1])


def fit_curve(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a text's evidence, lightly ridged, by Newton steps."""
    x, beta = np.hstack([found, np.ones((len(found), 1))]), np.zeros(found.shape[1] + 1)
    ridge = np.diag([0.02] * found.shape[1] + [1e-6])
    for _ in range(50):
        p = logistic(x @ beta)
        slope = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(slope, x.T @ (toxic - p) - ridge @ beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def distinct_texts(texts: list[list[str]], labels: np.ndarray, shared: int = 2, size: int = 8) -> list[int]:
    """Positions of texts that are no near copies of an earlier one.

    A near copy shares two of the eight words that come first in a hashed
    order of its long words.  Copies would make each of their words look as
    typical of toxic texts as an insult.
    """
    seen, kept = set(), []
    for k, (words, y) in enumerate(zip(texts, labels)):
        sign = {(y, h) for h in sorted(zlib.crc32(w.encode("utf-8", "replace")) for w in set(words) if len(w) > 8)[:size]}
        if len(sign & seen) < shared:
            kept.append(k)
            seen |= sign
    return kept


def fit_weights(positive: list[str], negative: list[str], settings: ToxicitySettings) -> tuple[np.ndarray, float]:
    """Nyström features over landmarks from both classes, the machine over them, and its weight per subsequence."""
    codes = letter_codes(positive + negative)[0]
    y = np.where(np.arange(len(codes)) < len(codes) - len(negative), 1.0, -1.0)
    rng, half = np.random.default_rng(7), settings.landmarks // 2
    marks = np.unique(np.concatenate([codes[rng.permutation(np.flatnonzero(y == side))[:half]] for side in (1, -1)]), axis=0)
    value, vector = np.linalg.eigh(kernel(marks, marks).astype(float))
    kept = value > 1e-4
    root = vector[:, kept] / np.sqrt(value[kept])
    beta, intercept = fit_machine(kernel(codes, marks) @ root, y, settings.penalty)
    share = (root @ beta) / norms(marks)
    weights = np.zeros(1 << 20)
    for discount, ids, real in subsequences(marks):
        np.add.at(weights, ids[real], (discount * share[:, None] * real)[real])
    return weights.astype(np.float32), intercept


def fit_texts(texts: list[str | None], toxic: list[int], settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit the model on a bounded list of labelled texts.

    The toxic texts are split in two halves.  The machine fitted on one half
    chooses the witnesses of the other, so that no text vouches for its own
    words; the logistic curve is fitted on such scores too.  Without any word
    in one of the two classes there is nothing to separate: every text then
    scores the share of toxic texts.
    """
    texts, labels = [words_of(t) for t in texts], np.array(toxic, dtype=int)
    kept = distinct_texts(texts, labels)
    texts, labels = [texts[k] for k in kept], labels[kept]
    bags = [sorted(set(words)) for words in texts]
    clean = Counter(w for bag, y in zip(bags, labels) if not y for w in bag)
    guilty = Counter(w for bag, y in zip(bags, labels) if y for w in bag)
    if not clean or not guilty:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        return ToxicityModel(np.zeros(1 << 20, dtype=np.float32), -1.0, np.array([0, 0, 0, 0, np.log(share / (1 - share))]))
    # A word can mark a text as toxic if it is ten times as common there as in clean texts.
    margin = 10 * (labels == 1).sum() / (labels == 0).sum()
    negative = sorted((w for w, n in clean.items() if guilty[w] <= margin * n),
                      key=lambda w: zlib.crc32(w.encode("utf-8", "replace")))[:settings.clean_words]
    suspects = [[w for w in bag if guilty[w] > margin * clean[w]] for bag, y in zip(bags, labels) if y]
    halves = [suspects[0::2], suspects[1::2]]
    machines = [(contrast(clean, int((labels == 0).sum()), half), 0.0) for half in halves]
    for _ in range(settings.rounds):
        witnesses = [witnesses_of(halves[1 - k], *machines[k]) for k in (0, 1)]
        machines = [fit_weights(witnesses[1 - k] or witnesses[k] or suspects[0], negative, settings) for k in (0, 1)]
    final = fit_weights(sorted({w for k in (0, 1) for w in witnesses_of(halves[1 - k], *machines[k])}), negative, settings)
    words = sorted({w for bag in bags for w in bag})
    scores = [dict(zip(words, word_scores(words, *machine).tolist())) for machine in machines]
    # Machine k was not fitted on half k, which holds every second toxic text.
    turn = np.where(labels == 1, np.cumsum(labels) - 1, np.arange(len(labels))) % 2
    found = np.array([evidence(text, scores[k]) for text, k in zip(texts, turn)])
    return ToxicityModel(*final, fit_curve(found, labels))


def contrast(clean: Counter, n_clean: int, toxic_bags: list[list[str]]) -> np.ndarray:
    """First guess of the weights: how surely toxic texts hold a subsequence more often than clean ones."""
    share = []
    for count, n in ((clean, n_clean), (Counter(w for bag in toxic_bags for w in bag), len(toxic_bags))):
        total, words = np.zeros(1 << 20), sorted(count)
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            codes, owner = letter_codes(part)
            often = np.array([count[w] for w in part], dtype=float)[owner]
            for _, ids, real in subsequences(codes):
                total += np.bincount(ids[real], (often[:, None] * real)[real], minlength=1 << 20)
        share.append(total / max(n, 1))
    error = np.sqrt((share[0] + share[1] + 1 / max(len(toxic_bags), 1)) / max(len(toxic_bags), 1))
    return ((share[1] - share[0]) / error).astype(np.float32)


def witnesses_of(bags: list[list[str]], weights: np.ndarray, intercept: float, most: int = 3) -> list[str]:
    """The words of each toxic text that score highest: the best one, and others close to it."""
    words = sorted({w for bag in bags for w in bag})
    score = dict(zip(words, word_scores(words, weights, intercept).tolist()))
    chosen = set()
    for bag in filter(None, bags):
        best = sorted(bag, key=lambda w: (-score[w], w))[:most]
        chosen.update(w for w in best if score[w] > max(0, 0.7 * score[best[0]]))
    return sorted(chosen)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit the model on a bounded sample of the labelled documents.

    At most ``texts_per_class`` labelled ids of each class, in the order of a
    hash of the id, are joined to the documents.  Rows without a label, an id
    or a text are not used.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).dropna()
    sample = [known.filter(F.col("_toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(settings.texts_per_class)
              for y in (0, 1)]
    # Two classes of texts_per_class ids each: small enough to broadcast by construction.
    picked = F.broadcast(sample[0].unionByName(sample[1]))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .filter(F.length("_text") <= settings.chars_per_text)
            .join(picked, "_id").select("_id", "_text", "_toxic").collect())
    rows.sort(key=lambda r: (r["_id"], r["_text"]))
    return fit_texts([r["_text"] for r in rows], [r["_toxic"] for r in rows], settings)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, from its whole length; null and empty texts score like a clean word."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted, known = shared.value, {}
        for texts in batches:
            found, values = [], iter(texts)
            # A few texts at a time, so that the words held at once stay few.
            while group := [words_of(t.as_py()) for t in islice(values, 16)]:
                if len(known) > 150_000:
                    known.clear()
                new = sorted(set().union(*group) - known.keys())
                if new:
                    known.update(zip(new, word_scores(new, fitted.weights, fitted.intercept).tolist()))
                found += [evidence(words, known) for words in group]
            yield pa.array(fitted.probability(found))

    return score(text)
