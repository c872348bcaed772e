"""Language of documents: first the family, then the language within it.

A linear support vector machine per family picks the family; inside it, one per pair of languages
casts a vote, so closely related languages are told apart by what differs between just those two.
The features are shares of hashed runs of one to three bytes over whole texts, in lower case and with
everything between words as one mark.  Training takes a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalake.llm.words import slices, text_bytes
from qalake.session import ship_package

UNKNOWN = "und"
LETTER = r"\p{L}"
DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 500
#: A text in no known language is not even half as close to any as nearly all documents are to their own.
CLOSENESS = 0.5
#: Shorter texts have too few letters to be turned away.
JUDGED_CHARACTERS = 100

#: Closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def byte_runs(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed runs of 1, 2 and 3 bytes starting at each place, and the texts' offsets among them."""
    data, offsets = text_bytes(column)
    marks = np.zeros(len(data) + 1, bool)
    marks[offsets] = True
    letters = _LETTERS[data]
    keep = marks[:-1] | (letters != 32)
    keep[1:] |= letters[:-1] != 32
    letters, at = letters[keep], np.append(0, np.cumsum(keep))[offsets]
    padded = np.append(letters, [np.uint32(32)] * 2).astype(np.uint32)
    runs, code = [], np.zeros(len(letters), np.uint32)
    for n in range(3):
        code = (code * np.uint32(0x01000193)) ^ padded[n : n + len(letters)]
        mixed = code * np.uint32(0x9E3779B1)
        runs.append(((mixed >> np.uint32(20)) ^ np.uint32(n * 1365)) % np.uint32(DIMENSIONS))
    return runs, at


def shares(column: pa.Array) -> np.ndarray:
    """A row of features per text, of length 1; texts without letters have zeros."""
    runs, at = byte_runs(column)
    out = np.empty((len(column), DIMENSIONS), np.float32)
    for k, (a, b) in enumerate(zip(at, at[1:])):
        out[k] = sum(np.bincount(r[a:b], minlength=DIMENSIONS) for r in runs)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights, the bias last, of an L2-regularised squared-hinge machine, by dual coordinate descent."""
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, len(y) / (2 * max(1, positive.sum())), len(y) / (2 * max(1, (~positive).sum())))
    diagonal = 1 / (2 * cost * weight)
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    norms = (x * x).sum(axis=1) + diagonal
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(-alpha[i], (1 - y[i] * (x[i] @ w) - diagonal[i] * alpha[i]) / norms[i])
            alpha[i] += step
            w += step * y[i] * x[i]
    return w


@dataclass
class LanguageModel:
    """Machines over shared features: `families[k]` belongs to row k, `pairs` to the rows after them."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray = field(repr=False)
    centres: np.ndarray = field(repr=False)
    least: float

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, how sure the closest decision was, from 0 to 1, and whether the
        text is close enough to any known language for that to mean something."""
        x = shares(column)
        known = (x @ self.centres.T).max(axis=1) >= self.least
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-2 * np.abs(margins)))
        column_of = {pair: len(self.families) + k for k, pair in enumerate(self.pairs)}
        best = margins[:, : len(self.families)].argmax(axis=1)
        names, scores = [], np.ones(len(x))
        for i, k in enumerate(best):
            languages = self.languages[self.families[k]]
            votes = dict.fromkeys(languages, 0.0)
            for pair in combinations(languages, 2):
                margin = margins[i, column_of[pair]]
                votes[pair[int(margin < 0)]] += 1 + min(abs(margin), 1) / 1000
            name = max(votes, key=votes.get)
            names.append(name)
            own = [sure[i, column_of[pair]] for pair in combinations(languages, 2) if name in pair]
            scores[i] = min([sure[i, k] if len(self.families) > 1 else 1.0, *own])
        return names, scores, known


def _centres(x: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, float]:
    """The mean features of each language, and how close a text must be to one of them.

    The bound comes from a fifth of the documents, which the means then leave out.
    """
    held = np.arange(len(names)) % 5 == 4
    means = np.stack([x[~held & (names == name)].mean(axis=0) if (~held & (names == name)).any() else x[names == name].mean(axis=0) for name in sorted(set(names.tolist()))])
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    closeness = (x[held] @ means.T).max(axis=1) if held.any() else np.zeros(1)
    return means, CLOSENESS * float(np.quantile(closeness, 0.01))


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit the machines on up to `per_language` documents of each language, chosen by a hash of the id.

    Rows with a null language or a text without letters are left out; without any row left there is
    no model.
    """
    ship_package(labelled.sparkSession)
    text = F.col(text_column).cast("string")
    usable = labelled.where(F.col(language_column).isNotNull() & text.rlike(LETTER))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "id"))
    chosen = usable.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("order"), F.col(language_column).alias("lang")).withColumn("rank", rank).where(F.col("rank") <= per_language).select("id", "lang").distinct()
    rows = usable.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"), text.alias("text")).join(F.broadcast(chosen), ["id", "lang"])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "features": [row.tobytes() for row in shares(batch.column("text"))]})

    sample = rows.select("lang", "text").mapInArrow(featurise, "lang string, features binary").toArrow()
    if not sample.num_rows:
        return None
    names = np.array(sample.column("lang").to_pylist())
    x = np.frombuffer(b"".join(sample.column("features").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    order = np.lexsort((x @ np.arange(DIMENSIONS), names))
    names, x = names[order], x[order]
    languages: dict[str, list[str]] = {}
    for name in sorted(set(names.tolist())):
        languages.setdefault(_family(name), []).append(name)
    families = sorted(languages)
    family = np.array([_family(name) for name in names])
    pairs = [pair for members in languages.values() for pair in combinations(members, 2)]
    weights = [fit_svm(x, family == f) if len(families) > 1 else np.ones(DIMENSIONS + 1) for f in families]
    for a, b in pairs:
        own = (names == a) | (names == b)
        weights.append(fit_svm(x[own], names[own] == a))
    return LanguageModel(families, languages, pairs, np.array(weights), *_centres(x, names))


def language_of(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """A text's `lang`, `score` (0 to 1) and whether it is in a `known` language at all.

    Texts that are null or have no letter are `und` with score 0, as is everything without a model.
    """
    ship_package(spark)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)  # a fixed number of weights per language

    @F.pandas_udf("struct<lang:string,score:double,known:boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(pa.array(texts.iloc[k : k + 500], pa.string(), from_pandas=True)) for k in range(0, len(texts), 500)]
        names, scores, known = ([x for part in column for x in part] for column in zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"lang": names, "score": scores, "known": np.array(known, bool) | (texts.str.len().to_numpy() < JUDGED_CHARACTERS)})

    text = text.cast("string")
    return F.when(text.rlike(LETTER), predict(text)).otherwise(unknown)


def identify(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, replacing columns of these names."""
    found = docs.withColumn("__found", language_of(docs.sparkSession, model, F.col(text_column)))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The documents in a language of the model, columns unchanged; without a model, all that have letters.

    Null texts, texts without a letter and those far from every known language are left out.
    """
    if model is None:
        return docs.where(F.col(text_column).cast("string").rlike(LETTER))
    return docs.where(language_of(docs.sparkSession, model, F.col(text_column))["known"])
