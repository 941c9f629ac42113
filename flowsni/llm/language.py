"""Language identification by the nearest of several centroids per language.

A text is the vector of its hashed letter trigrams, weighted by TF-IDF and scaled to length one. Each
language is learned as a few clusters, since prose, lists and headings of one language differ. A text
gets the language of the centroid with the highest cosine, and is rejected when it is much farther from
that centroid than labelled texts of its length are from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 8192
#: Trigrams from which a text can be rejected for its distance; shorter ones are far from any centroid.
ENOUGH = 40
#: Numbers of trigrams for which a model has limits; between them, limits follow the logarithm.
SIZES = 2 ** np.arange(5, 13)
_LETTERS: list[np.ndarray] = []


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram of letters occurs; words are set off by single blanks."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _LETTERS[0][codes]
    if not letters.any():
        return np.zeros(BUCKETS, np.float32)
    codes = np.where(letters, codes, 32)
    first = np.ones(len(codes), bool)
    first[1:] = letters[:-1]
    codes = np.concatenate([[32], codes[letters | first], [32]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(31) + codes[1:-1]) * np.uint32(2654435761) + codes[2:] * np.uint32(40503 * 65537)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)
    return np.bincount(mixed >> np.uint32(19), minlength=BUCKETS).astype(np.float32)


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / max(float(np.linalg.norm(v)), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by cosine, the first ones far from each other, and the sum of each one's members.

    Clusters of less than a twentieth of the vectors are left out: a few texts that are partly in another
    language would otherwise stand for all texts in it.
    """
    centroids = vectors[:1]
    for _ in range(1, min(k, len(vectors))):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[nearest == i].sum(0) for i in range(len(centroids))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centroids)
    members = np.bincount((vectors @ centroids.T).argmax(1), minlength=len(centroids))
    centroids = centroids[members >= len(vectors) / 20]
    nearest = (vectors @ centroids.T).argmax(1)
    return centroids, np.array([vectors[nearest == i].sum(0) for i in range(len(centroids))])


def _limits(texts: list[str], vectors: np.ndarray, centroids: np.ndarray, sums: np.ndarray, idf: np.ndarray,
            rare: float, slack: float) -> np.ndarray:
    """The cosine below which a text of each of SIZES is too far from the centroids.

    The median cosine of the texts, cut to a size, says what is usual for it. The limit is the share of the
    usual cosine that all but ``rare`` of the whole texts reach, times ``slack``. Each text is compared with
    the centroids as they are without it.
    """
    nearest = (vectors @ centroids.T).argmax(1)

    def cosine(v: np.ndarray, i: int) -> float:
        others = sums[nearest[i]] - vectors[i]
        similar = centroids @ v
        size = float(np.linalg.norm(others))
        similar[nearest[i]] = others @ v / size if size > 1e-3 else 0.0  # a text alone in its cluster
        return float(similar.max())

    usual = np.array([
        np.median([cosine(_vector(trigram_counts(t[:size]), idf), i) for i, t in enumerate(texts)]) for size in SIZES
    ])
    sizes = [trigram_counts(t).sum() for t in texts]
    shares = [
        cosine(v, i) / max(_at_size(usual, sizes[i]), 1e-12) for i, v in enumerate(vectors) if sizes[i] >= ENOUGH
    ]
    return usual * (slack * np.quantile(shares, rare) if shares else 0.0)


def _at_size(values: np.ndarray, size: float) -> float:
    """The value for a number of trigrams, from those for SIZES."""
    return float(np.interp(np.log2(size), np.log2(SIZES), values))


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, one per row, with their languages and, for each of SIZES, the cosine below which
    a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        counts = trigram_counts(text)
        if not counts.any() or not self.languages:
            return UNDETERMINED, 0.0, True
        similar = self.centroids @ _vector(counts, self.idf)
        best = int(similar.argmax())
        score = min(1.0, max(0.0, float(similar[best])))
        size = float(counts.sum())
        return self.languages[best], score, size >= ENOUGH and score < _at_size(self.limits[best], size)


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 500, clusters: int = 4, rare: float = 0.05, slack: float = 0.5,
) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts of each language, chosen by a hash of their id.

    Rows without a label are left out. A text is rejected when its cosine is below ``slack`` times what
    all but ``rare`` of the language's texts of its length reach, so unusual texts of a known language pass.
    An empty table gives a model that rejects everything.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col(lang_col).isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    labels = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    # Only hashes low enough for the language's size are ranked, about twice as many as wanted.
    sizes = labels.groupBy("lang").agg(F.count("*").alias("n"))  # as many rows as the model has languages
    low = (F.xxhash64("id") / 2.0**64 + 0.5) * F.col("n") <= 2 * per_language + 50
    chosen = labels.join(F.broadcast(sizes), "lang").where(low).withColumn("rank", rank)
    chosen = chosen.where(F.col("rank") <= per_language).select("id").distinct()
    texts = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id")  # bounded by per_language rows for each language

    def counted(texts: pd.Series) -> np.ndarray:
        counts = np.array([trigram_counts(t) for t in texts]).reshape(-1, BUCKETS)
        return counts[counts.any(1)]

    def in_texts(group: pd.DataFrame) -> pd.DataFrame:
        counts = counted(group["text"])
        return pd.DataFrame({"n": [len(counts)], "texts": [(counts > 0).sum(0).astype(float)]})

    by_language = sample.groupBy("lang")
    spread = by_language.applyInPandas(in_texts, "n long, texts array<double>").collect()
    total = sum(r["n"] for r in spread)
    idf = np.log((1 + total) / (1 + sum((np.array(r["texts"]) for r in spread), np.zeros(BUCKETS)))) + 0.1
    weights = spark.sparkContext.broadcast(idf.astype(np.float32))

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in group.sort_values("id")["text"] if trigram_counts(t).any()]
        if not texts:
            return pd.DataFrame({"lang": [], "limits": [], "centroid": []})
        vectors = np.array([_vector(trigram_counts(t), weights.value) for t in texts])
        centroids, sums = _clusters(vectors, clusters)
        limits = _limits(texts, vectors, centroids, sums, weights.value, rare, slack)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "limits": [limits] * len(centroids), "centroid": list(centroids)})

    kind = "lang string, limits array<double>, centroid array<float>"
    rows = by_language.applyInPandas(clustered, kind).collect()
    return LanguageModel(
        [r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32).reshape(-1, BUCKETS),
        np.array([r["limits"] for r in rows]).reshape(-1, len(SIZES)), weights.value,
    )


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """The language of each whole text: ``lang``, ``score`` (0 to 1) and ``rejected``. Texts that are null
    or have no letter are undetermined and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predict(F.col(text_col))
