"""A quality classifier learned from trusted good texts and unlabelled ones.

Labels say which texts are good; for the rest of the web nothing is known.  The classifier minimises the non-negative unbiased risk
of positive-unlabelled learning: with the prior share p of good texts, the risk on bad texts is that on unlabelled texts taken as
bad, less p times that on good texts taken as bad, and never below zero.  The prior share is itself estimated without bad texts: among
the unlabelled texts that look best to a first model, the good ones are as common, relative to their number, as among the trusted ones.

The model is linear over the shape of a text: which kinds of characters follow each other, how long and how varied its words are and
how often they repeat.  Neither language, source nor words themselves are inputs.

The fit takes at most ``SAMPLE`` good and ``SAMPLE`` unlabelled rows, those with the smallest hashes, so reruns agree; all documents
are scored on their whole texts.

Defined results: a null or empty text has all features at zero and gets a score like any other.  Rows with a null label are
unlabelled.  Without any good text nothing can be learned, and every text gets the score 0.5.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.tables import small_side, stored, unit_hash
from dnsenrich.llm.word_hashes import hash_words, text_slices

#: Rows of each kind that the model is fitted on, at most.
SAMPLE = 10_000

#: Kinds of bytes: control, lower case, upper case, digit, blank, line end, marks that end or part sentences, and other signs.
KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "'\"", "()[]{}<>", "|", "#$%&*+=@^~`", "-_/\\"]
BEYOND_ASCII = len(KINDS)
N_KINDS = 16
#: Pairs of kinds, and six numbers about words.
N_FEATURES = N_KINDS**2 + 6


def _kind_of_byte() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for k, letters in enumerate(KINDS):
        kinds[[ord(c) for c in letters]] = k
    kinds[128:] = BEYOND_ASCII
    return kinds


def text_features(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of numbers for each text of a slice."""
    n, sizes = len(at) - 1, np.diff(at)
    kinds = _kind_of_byte()[data]
    row = np.repeat(np.arange(n), sizes)
    pairs = np.bincount(row[:-1] * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:], minlength=n * N_KINDS**2) if len(data) > 1 else np.zeros(n * N_KINDS**2)
    shares = pairs.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    words, first = hash_words(data, at)
    more = np.zeros((n, 6))
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            own = words[a:b]
            _, counts = np.unique(own, return_counts=True)
            twice = np.mean(own[1:] == own[:-1]) if b - a > 1 else 0
            more[k] = [np.log1p(b - a) / 10, sizes[k] / (b - a) / 10, len(counts) / (b - a), counts.max() / (b - a), twice, np.log(len(counts)) / np.log(b - a + 1)]
    return np.hstack([np.sqrt(shares), more]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that a text is good, 0 to 1."""
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by Adam over all rows.

    Where the estimated risk on bad texts falls below zero, a step goes against its gradient, which undoes the overfit.
    """
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.hstack([np.clip((x - mean) / spread, -8, 8), np.ones((len(x), 1))]).astype(np.float64) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        bad_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        bad_grad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        grad = -bad_grad if bad_risk < 0 else prior * (p.T @ (sp - 1)) / len(p) + bad_grad
        grad = grad + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, spread, w, prior)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    A model fitted on half of the rows scores the other half.  Of the unlabelled texts above a score, at least the share of trusted ones
    above it, times the prior, are good.  The tightest of these bounds, each with room for chance, is the estimate.
    """
    halves = [(x[::2], x[1::2] if len(x) > 1 else x) for x in (good, unlabelled)]
    model = fit_positive_unlabelled(halves[0][0], halves[1][0], 0.5)
    trusted, others = (np.sort(model.score(half[1])) for half in halves)
    above = [1 - np.searchsorted(scores, trusted, "left") / len(scores) for scores in (trusted, others)]
    room = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(trusted)) + 1 / np.sqrt(len(others)))
    best = int(((above[1] + room) / above[0]).argmin())
    return float(np.clip(above[1][best] / above[0][best], 0.01, 0.99))


def _per_text(make: Callable[[np.ndarray, np.ndarray], pa.Array], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([make(data, at) for _, data, at in text_slices(texts)] or [pa.array([], kind)])


def _feature_bytes(texts: pa.Array) -> pa.Array:
    return _per_text(lambda data, at: pa.array([x.tobytes() for x in text_features(data, at)], pa.binary()), texts, pa.binary())


def fit_quality_model(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample: int = SAMPLE) -> QualityModel:
    """Learn from ``labels`` (``doc_id, quality``; 1: trusted as good) and the texts of ``docs``; other labels are not looked at."""
    ids = docs.select("doc_id").where("doc_id is not null")
    good = labels.where("quality = 1").select("doc_id", F.lit(1).alias("good")).join(ids, "doc_id", "left_semi")
    some = [x.orderBy(unit_hash(5, F.col("doc_id")), "doc_id").limit(sample) for x in (good, ids.select("doc_id", F.lit(0).alias("good")))]
    chosen = small_side(stored(some[0].unionAll(some[1]), "fitted-on"))
    features = F.arrow_udf(_feature_bytes, "binary")
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("good", features("text").alias("x")).toArrow()
    x, good = np.array([np.frombuffer(b, np.float32) for b in rows["x"].to_pylist()]), np.array(rows["good"].to_pylist(), bool)
    if not good.any():
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(N_FEATURES + 1), 0.5)
    return fit_positive_unlabelled(x[good], x[~good], prior or estimate_prior(x[good], x[~good]))


def quality_score(model: QualityModel) -> Callable[[str], Column]:
    """A column function: text to the chance that it is good."""

    def score(texts: pa.Array) -> pa.Array:
        return _per_text(lambda data, at: pa.array(model.score(text_features(data, at)).astype(np.float64)), texts, pa.float64())

    return F.arrow_udf(score, "double")
