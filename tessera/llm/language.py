"""Language identification in two steps: the family, then the language.

Languages are grouped into families by how alike their letter statistics are.
A linear support vector machine per family decides which family a text belongs
to; within it, one machine per pair of languages votes. Close relatives are so
told apart by machines that saw nothing but the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Training texts per language, the first by a hash of the key.
TEXTS_PER_LANGUAGE = 300
FEATURES = 4096
UNDETERMINED = "und"


def letter_features(text: str) -> np.ndarray:
    """Hashed counts of one to three successive bytes of the whole text in
    lower case, as square roots scaled to length 1."""
    a = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    pairs = a[:-1] * np.uint32(2654435761) + a[1:] * np.uint32(40503)
    triples = pairs[:-1] * np.uint32(31) + a[2:] * np.uint32(2246822519)
    counts = np.zeros(FEATURES)
    for grams in (a * np.uint32(3266489917), pairs, triples):
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(2246822507)
        counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge
    loss, both classes of equal weight) by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * x.T @ (share * y * slack)
        before, weights = weights, ahead - gradient / (4 + penalty)  # rows have length sqrt(2)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def families(centres: dict[str, np.ndarray]) -> list[list[str]]:
    """Merge the two most alike groups of languages until about the square
    root of their number is left."""
    groups = [[name] for name in sorted(centres)]
    while len(groups) > math.ceil(math.sqrt(len(centres))):
        alike = lambda pair: np.mean([centres[a] @ centres[b] for a in pair[0] for b in pair[1]])
        first, second = max(combinations(groups, 2), key=alike)
        groups = [g for g in groups if g not in (first, second)] + [first + second]
    return groups


class LanguageModel:
    def __init__(self, x: np.ndarray, names: np.ndarray):
        centres = {str(name): x[names == name].mean(axis=0) for name in np.unique(names)}
        self.families = families(centres)
        self.family_machines = [fit_machine(x, np.isin(names, family)) for family in self.families]
        self.pair_machines = {}
        for family in self.families:
            for a, b in combinations(family, 2):
                own = np.isin(names, [a, b])
                self.pair_machines[a, b] = fit_machine(x[own], names[own] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        """A learned language and a confidence from 0 to 1; ``und`` and 0 for
        a text without letters."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        x = letter_features(text)
        margin = lambda machine: float(x @ machine[:-1] + machine[-1])
        margins = [margin(machine) for machine in self.family_machines]
        family = self.families[int(np.argmax(margins))]
        votes = {name: [0, 0.0] for name in family}
        for pair in combinations(family, 2):
            value = margin(self.pair_machines[pair])
            winner = votes[pair[value < 0]]
            winner[0], winner[1] = winner[0] + 1, winner[1] + abs(value)
        name = max(family, key=lambda name: votes[name])
        weakest = min([max(margins), *([votes[name][1] / votes[name][0]] if votes[name][0] else [])])
        return name, 1 / (1 + math.exp(-4 * weakest))


def fit_languages(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learn from at most ``texts_per_language`` texts of each language; rows
    without text or language teach nothing."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(first)).filter(F.col("n") <= texts_per_language)
    # the chosen keys are few by the limit above, however large the table
    texts = rows.join(F.broadcast(chosen.select("id").distinct()), "id").select("lang", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [letter_features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.record_batch({"lang": batch.column(0), "x": pa.array(x, pa.binary())})

    sample = texts.mapInArrow(features, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, np.array(sample["lang"].to_pylist(), dtype=str))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if the model saw no language. Repeated rows are predicted each; other
    columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            names, scores = zip(*found, strict=True) if found else ([], [])
            yield pa.record_batch(
                {"doc_id": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the key, and those without a
    key are never taught."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every row of the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
