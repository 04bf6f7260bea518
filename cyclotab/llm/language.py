"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language or text in order. The
distance of a text from a language adds up how far each of the text's n-grams
is out of place in the language's profile; the nearest language wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclotab.llm.common import give_back_memory, is_held_out, read_table
from cyclotab.session import ship_package

#: Length of a profile, and the rank distance of an n-gram that it lacks.
PROFILE = 400
UNKNOWN = "und"

#: Texts whose words are counted together.
GROUP_TEXTS = 1000

_WORD = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """The words of a text in lower case: runs of letters only."""
    found = _WORD.findall(text.lower())
    if "".join(found).isalpha() or not found:
        return found
    # Fractions, superscripts and the like count as word characters but are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three characters of the words with a space at
    either end, as numbers, and the index of the word that each comes from."""
    c = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
    space = c == 32
    word = np.cumsum(space) - 1
    one, three = ~space, ~space[1:-1]
    pairs = (c[:-1] << 21) | c[1:]
    return (np.concatenate([c[one], pairs, ((pairs[:-1] << 21) | c[2:])[three]]),
            np.concatenate([word[one], np.where(space[1:], word[:-1], word[1:]), word[1:-1][three]]))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    groups = (batch.iloc[i:i + GROUP_TEXTS] for batch in batches for i in range(0, len(batch), GROUP_TEXTS))
    for group in groups:
        for lang, texts in group.groupby("lang")["text"]:
            words: Counter[str] = Counter()
            for text in texts:
                words.update(letter_runs(text))
            if words:
                grams, word = ngrams(list(words))
                found, index = np.unique(grams, return_inverse=True)
                times = np.fromiter(words.values(), np.int64, len(words))[word]
                yield pd.DataFrame({"lang": lang, "gram": found,
                                    "n": np.bincount(index, times, len(found)).astype(np.int64)})
    give_back_memory()


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams per language over all of ``docs``,
    most frequent first (ties: smaller code). Rows lacking text or ``lang`` teach nothing."""
    ship_package(docs.sparkSession)
    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
              .mapInPandas(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
           .select("lang", "gram", "place").toPandas().sort_values(["lang", "place"]))
    return {str(lang): rows["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1: every n-gram in its place,
    0: none known) from the whole text. Null texts and texts without a letter
    give ``und`` and 0, as all texts do if there is no profile; ties go to the
    first language by name. Columns of these names that ``docs`` has are replaced."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    places = np.full((len(known) + 1, len(names)), -1, np.int64)
    for j, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), j] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        words = letter_runs(text or "")
        if not words or not names:
            return UNKNOWN, 0.0
        grams, times = np.unique(ngrams(words)[0], return_counts=True)
        own = grams[np.lexsort((grams, -times))[:size]]
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = places[at]
        away = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(0)
        best = int(away.argmin())
        return names[best], 1 - float(away[best]) / (size * len(own))

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])
        give_back_memory()

    ship_package(docs.sparkSession)
    found = docs.withColumn("_guess", guess("text"))
    return found.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")


def least_score(taught: DataFrame) -> float:
    """The score below which a text is in none of the learned languages, from the
    predictions of :func:`identify` for all texts that taught them: three interquartile
    ranges under the lower quartile of their scores. Mislabelled texts hardly move it."""
    # Three decimals, so that exact quartiles need to count a thousand values only.
    low, high = taught.where(F.col("lang_pred") != UNKNOWN).agg(
        F.percentile(F.round("score", 3), [0.25, 0.75])).first()[0] or (None, None)
    return 0.0 if low is None else low - 3 * (high - low)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned from the others."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~is_held_out()))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
