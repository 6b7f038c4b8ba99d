"""Language identification by a byte convolutional network.

Filters of several widths slide over windows of raw bytes; each window keeps
the strongest answer of every filter, and a softmax over those names the
language. A text is the mean of all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import tokens
from feedloom.llm.sampling import labelled_windows
from feedloom.llm.toxicity import held_out

WINDOW = 256  # bytes; a shorter rest is padded with zeros
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
SAMPLE = 3_000  # windows per language that the network is fitted on
BATCH = 64
EPOCHS = 4
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[i][j]`` holds, per byte value, what byte ``j`` under a filter of
    width ``WIDTHS[i]`` adds to its answer."""

    languages: list[str]
    filters: list[np.ndarray]  # (width, 256, FILTERS)
    bias: np.ndarray  # (widths, FILTERS)
    softmax: np.ndarray  # (widths * FILTERS, languages)
    prior: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each window, and where it was."""
        strongest, places = [], []
        for i in range(len(WIDTHS)):
            answers = self._answers(windows, i)
            place = answers.argmax(axis=1)
            places.append(place)
            strongest.append(np.take_along_axis(answers, place[:, None], axis=1)[:, 0] + self.bias[i])
        return np.concatenate(strongest, axis=1), np.concatenate(places, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        strongest = [self._answers(windows, i).max(axis=1) + self.bias[i] for i in range(len(WIDTHS))]
        return _softmax(np.maximum(np.concatenate(strongest, axis=1), 0) @ self.softmax + self.prior)

    def _answers(self, windows: np.ndarray, i: int) -> np.ndarray:
        """What the filters of one width say at each place."""
        width, tables = WIDTHS[i], self.filters[i]
        answers = np.take(tables[0], windows[:, : WINDOW - width + 1], axis=0)
        for j in range(1, width):
            answers += np.take(tables[j], windows[:, j : WINDOW - width + 1 + j], axis=0)
        return answers


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes, and the text of each."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    places = begin[:, None] + np.arange(WINDOW)
    padded = np.r_[data, np.zeros(WINDOW, np.uint8)]
    return np.where(places < offsets[text + 1][:, None], padded[places], 0), text


def fit(windows: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Train the network by gradient steps on ``windows`` (one row of bytes each) and
    their languages. Every epoch goes through all of them."""
    names = sorted(set(languages))
    random = np.random.default_rng(0)
    network = ByteNetwork(
        names,
        [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros((len(WIDTHS), FILTERS), np.float32),
        random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    if len(names) < 2:
        return network
    label = np.searchsorted(names, languages)
    parts = [*network.filters, network.bias, network.softmax, network.prior]
    squares = [np.full_like(p, 1e-6) for p in parts]
    for epoch in range(EPOCHS):
        order = random.permutation(len(windows))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            answers, places = network.pooled(windows[batch])
            active = np.maximum(answers, 0)
            error = _softmax(active @ network.softmax + network.prior)
            error[np.arange(len(batch)), label[batch]] -= 1
            error /= len(batch)
            back = (error @ network.softmax.T) * (answers > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                slope = np.zeros_like(network.filters[i])
                mine = slice(i * FILTERS, (i + 1) * FILTERS)
                column = np.broadcast_to(np.arange(FILTERS), back[:, mine].shape)
                for j in range(width):
                    byte = np.take_along_axis(windows[batch], places[:, mine] + j, axis=1)
                    np.add.at(slope[j], (byte, column), back[:, mine])
                slopes.append(slope)
            slopes += [back.sum(axis=0).reshape(network.bias.shape), active.T @ error, error.sum(axis=0)]
            for part, slope, square in zip(parts, slopes, squares):
                square += 0.05 * (slope**2 - square)
                part -= (0.01 / (1 + epoch)) * slope / (np.sqrt(square) + 1e-4)
    return network


def fit_language(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE) -> ByteNetwork | None:
    """A network for all languages of ``labelled``, fitted on the driver on about
    ``per_language`` windows of each, from texts of any length; None without any labelled text."""
    sample = labelled_windows(labelled, lang, text, per_language, WINDOW)
    if not len(sample):
        return None
    padded = b"".join(bytes(piece).ljust(WINDOW, b"\0") for piece in sample["piece"])
    return fit(np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), sample["label"].tolist())


def predict_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and its probability ``score``. Whole texts are read. A
    null text, one without a letter, and every text if there is no network, is
    ``und`` with score 0. Columns that already have these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)
    letters = "__has_letter"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in tokens.pieces(batches, text, 500_000):
            windows, owner = cut_windows(*tokens.utf8(batch.column(text)))
            total = np.zeros((batch.num_rows, len(network.languages)))
            for at in range(0, len(windows), BATCH):  # few enough to stay in the cache
                np.add.at(total, owner[at : at + BATCH], network.probabilities(windows[at : at + BATCH]))
            mean = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            known = batch.column(letters).to_numpy(zero_copy_only=False).astype(bool)
            best = mean.argmax(axis=1)
            names = np.where(known, np.array(network.languages, object)[best], UNKNOWN)
            score = np.where(known, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0)
            keep = [n for n in batch.schema.names if n != letters]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in keep], pa.array(names, pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    marked = docs.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return marked.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language, from a network that never saw a quarter of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    network = fit_language(docs.where(~held_out(4, 2)))
    return predict_language(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )
