"""Find licence phrases through a positional index of their rarest words.

A phrase is looked up by the word that the fewest documents of the corpus
hold.  Every place of that word in a text is a posting; it counts where the
phrase's second-rarest word stands at the right distance from it, and the
licence is named only where all words of the phrase stand in order.

Words are runs of letters, digits and non-ASCII characters; only A-Z is read
without regard to case.  A null or empty text has no words and no licence.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Phrase:
    """A phrase that must stand in a text for its licence to apply."""

    text: str
    label: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


#: The first four are the base phrases whose places are counted.
PHRASES = (
    Phrase("gnu general public license", "gpl", base=True),
    Phrase("apache license", "apache", base=True),
    Phrase("cc by", "cc-by", base=True),
    Phrase("mit license", "mit", base=True),
    Phrase("gnu lesser general public license", "lgpl"),
    Phrase("gnu affero general public license", "agpl"),
    Phrase("mozilla public license", "mpl"),
    Phrase("eclipse public license", "epl"),
    Phrase("boost software license", "boost"),
    Phrase("bsd license", "bsd"),
    Phrase("redistribution and use in source and binary forms", "bsd"),
    Phrase("permission is hereby granted free of charge", "mit"),
    Phrase("free and unencumbered software released into the public domain", "unlicense"),
    Phrase("creative commons attribution", "cc-by"),
    Phrase("all rights reserved", "proprietary"),
)

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def rarity(docs: DataFrame, phrases: tuple[Phrase, ...] = PHRASES) -> dict[str, float]:
    """Inverse document frequency of every licence word over all texts."""
    vocabulary = sorted({w for p in phrases for w in p.words})
    present = F.array_distinct(F.filter(F.transform(words_of(F.col("text")), F.lower), lambda w: w.isin(vocabulary)))
    found = docs.select(F.explode(present).alias("word")).groupBy("word").count()
    # One row per licence word at most.
    seen = {r["word"]: r["count"] for r in found.collect()}
    most = max(seen.values(), default=1)
    return {w: log((1 + most) / (1 + seen.get(w, 0))) for w in vocabulary}


def _places(phrase: Phrase, idf: dict[str, float]) -> tuple[Column, Column]:
    """Starts where the two rarest words stand in place, and the starts where all do."""
    words = phrase.words
    first, second = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:2]
    at = lambda start, i: _ascii_lower(F.get("_words", start + i))
    postings = F.filter("_postings", lambda p: p["word"] == words[first])
    starts = F.transform(postings, lambda p: p["place"] - first)
    aligned = F.filter(starts, lambda s: at(s, second) == words[second])
    # A text that begins inside the phrase would have its start before the first word.
    inside = F.filter(aligned, lambda s: s >= 0)
    whole = F.filter(inside, lambda s: F.array_join(F.transform(F.slice("_words", s + 1, len(words)), _ascii_lower), " ") == phrase.text)
    return aligned, whole


def _labelled(starts: Column, phrase: Phrase) -> Column:
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(phrase.label).alias("label"), F.lit(phrase.base).alias("base")))


def scan_licenses(docs: DataFrame, phrases: tuple[Phrase, ...] = PHRASES) -> DataFrame:
    """Licence labels of every row of ``docs``, with the places of the base phrases.

    ``score`` is 1 where a whole phrase stands, 0.5 where only the two rarest
    words of one are in place, else 0.
    """
    idf = rarity(docs, phrases)
    rarest = {max(p.words, key=lambda w: (idf[w], -p.words.index(w))) for p in phrases}
    posting = lambda w, i: F.when(F.lower(w).isin(sorted(rarest)), F.struct(_ascii_lower(w).alias("word"), i.alias("place")))
    read = docs.select("doc_id", words_of(F.col("text")).alias("_words"))
    indexed = read.withColumn("_postings", F.filter(F.transform("_words", posting), lambda p: p.isNotNull()))
    found = [(p, *_places(p, idf)) for p in phrases]
    starts = F.flatten(F.array(*[_labelled(whole, p) for p, _, whole in found]))
    near = [F.size(aligned) > 0 for _, aligned, _ in found]
    any_near = near[0]
    for n in near[1:]:
        any_near = any_near | n
    # Texts without a posting skip the phrases altogether.
    has_posting = F.size("_postings") > 0
    none = F.array().cast("array<struct<start:int,label:string,base:boolean>>")
    placed = indexed.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.when(has_posting, starts).otherwise(none).alias("_found"),
        F.when(has_posting, any_near).otherwise(False).alias("_near"),
    )
    base = F.filter("_found", lambda f: f["base"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return placed.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"),
        F.array_max(base["start"]).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("_found")).alias("labels"),
        F.when(F.size("_found") > 0, 1.0).when(F.col("_near"), 0.5).otherwise(0.0).alias("score"),
    )
