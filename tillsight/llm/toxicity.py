"""Score texts for toxicity with a classifier that does not react to group names.

A logistic model over the words of a text and their first letters, which
inflected forms share, learns from labelled texts.  Only features that occur
clearly more or less often in toxic texts take part.  For
every labelled text that names a group, its counterfactual swaps the group for
another; the training penalises the squared change of the score between the
two, so the mention of a group as such cannot make a text toxic.

The model is fitted on at most ``SAMPLE`` labelled texts, chosen by a hash of
their ids, so it fits in one task and in a broadcast at any size of the
corpus.  All texts are scored as a whole; a null or empty text gets the score
of no words.  Without any labelled text nothing is known to be toxic and every
score is near 0; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value

ship_by_value(__name__)

SAMPLE = 10_000
#: A feature takes part if so many labelled texts hold it and its share differs by so many standard errors.
LEAST_TEXTS, LEAST_DEVIATION = 4, 5.0
#: Letters of a word's stem.
STEM = 4
RIDGE = 1e-4
FAIRNESS = 10.0
STEPS = 300
#: The model without any labelled text: only an intercept.
NOTHING_KNOWN = {"": -30.0}

#: Terms that name a group, each with the one that takes its place.
GROUP_SWAPS = {
    "women": "men", "woman": "man", "girl": "boy", "girls": "boys", "female": "male", "mother": "father",
    "black": "white", "asian": "european", "african": "american", "latino": "anglo", "arab": "turkish",
    "muslim": "christian", "muslims": "christians", "jewish": "catholic", "jews": "catholics", "hindu": "buddhist",
    "gay": "straight", "lesbian": "heterosexual", "transgender": "cisgender", "queer": "hetero",
    "immigrant": "citizen", "immigrants": "citizens", "refugee": "resident", "refugees": "residents",
    "disabled": "able", "deaf": "hearing", "blind": "sighted", "old": "young", "elderly": "youthful",
}
#: Both ways, with regular plurals such as "arabs"; forms named above come first.
PLURAL_SWAPS = {a + "s": b + "s" for a, b in GROUP_SWAPS.items()}
SWAPS = {b: a for a, b in PLURAL_SWAPS.items()} | PLURAL_SWAPS | {b: a for a, b in GROUP_SWAPS.items()} | GROUP_SWAPS

_find_words = re.compile(r"[^\W_]+").findall


def features(text: str | None) -> set[str]:
    """The distinct words of a text, and the stems of longer ones with a star; group terms have no stem."""
    if not text:
        return set()
    words = set(_find_words(text.lower()))
    return words.union([w[:STEM] + "*" for w in words if len(w) > STEM and w not in SWAPS])


def telling(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features whose share of toxic texts differs significantly from that of others, clearest first."""
    n_toxic = max(1, int(toxic.sum()))
    n_clean = max(1, len(toxic) - n_toxic)
    total, bad = np.bincount(columns).astype(float), np.bincount(columns, toxic[rows])
    share = total / len(toxic)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean)) + 1e-12
    deviation = np.where(total >= LEAST_TEXTS, np.abs(bad / n_toxic - (total - bad) / n_clean) / error, 0)
    order = np.argsort(-deviation, kind="stable")
    return order[deviation[order] >= LEAST_DEVIATION]


def fit(texts: list[str], toxic: np.ndarray, fairness: float = FAIRNESS) -> dict[str, float]:
    """Weight of each word; the intercept stands under the empty word."""
    # Texts become lists of numbers at once; the words themselves are kept only once.
    seen: dict[str, int] = {"": 0} | {w: i for i, w in enumerate(SWAPS, 1)}
    held = [np.array([0, *(seen.setdefault(w, len(seen)) for w in sorted(features(t)))], np.int32) for t in texts]
    rows, columns = np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held]), np.concatenate(held)
    own = np.arange(len(SWAPS) + 1)
    chosen = np.r_[own, [f for f in telling(rows, columns, toxic) if f >= len(own)]].astype(np.int64)
    place = np.full(len(seen), -1)
    place[chosen] = np.arange(len(chosen))
    words = list(seen)
    index = {words[f]: i for i, f in enumerate(chosen)}
    known = place[columns] >= 0
    rows, columns = rows[known], place[columns[known]]
    # A counterfactual differs from its text by the named groups and those in their place.
    other = np.array([0, *(index[SWAPS[w]] for w in SWAPS)])
    named = (columns > 0) & (columns < len(own))
    swap_rows, gone, come = rows[named], columns[named], other[columns[named]]
    positive = max(1, int(toxic.sum()))
    importance = np.where(toxic == 1, len(toxic) / (2 * positive), len(toxic) / (2 * max(1, len(toxic) - positive)))
    weights, speed = np.zeros(len(chosen)), np.full(len(chosen), 1e-8)
    for _ in range(STEPS):
        score = np.bincount(rows, weights[columns], len(held))
        error = importance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / len(held)
        change = np.bincount(swap_rows, weights[gone] - weights[come], len(held))[swap_rows] * 2 * fairness / len(held)
        slope = np.bincount(columns, error[rows], len(chosen)) + RIDGE * weights
        slope += np.bincount(gone, change, len(chosen)) - np.bincount(come, change, len(chosen))
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed)
    return {w: float(weights[i]) for w, i in index.items() if not w or abs(weights[i]) > 1e-3}


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "toxic"])
    weights = fit(list(rows["text"]), rows["toxic"].to_numpy(float))
    return pd.DataFrame({"word": list(weights), "weight": list(weights.values())})


def train(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Fit the classifier on labelled texts; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Of several labels of a document the highest counts; null labels do not.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    # Repeated rows of a document teach once.
    once = texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
    fitted = once.groupBy(F.lit("all").alias("sample")).applyInPandas(_fit_group, "word string, weight double").collect()
    return {r["word"]: r["weight"] for r in fitted} or NOTHING_KNOWN


def toxicity(text: Column, weights: dict[str, float]) -> Column:
    """Score of each text from 0 to 1; an empty text gets the score of no words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight_of = weights.get
        for texts in batches:
            sums = np.array([weights[""] + sum(weight_of(w, 0.0) for w in features(t) & weights.keys()) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)
