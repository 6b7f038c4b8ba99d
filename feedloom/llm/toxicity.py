"""Toxicity scores from subword-bag embeddings and a linear softmax.

Every word is the mean of the vectors of its character n-grams, so a
misspelling that was never seen still shares most of them with the word it
stands for. A few insults make a text toxic however long it is: words are
averaged over short stretches, and the worst stretch decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import tokens
from feedloom.llm.sampling import few_labels, labelled_texts

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4, 5, 6)
STRETCH = 2  # words averaged together; a single insult fades among more
SAMPLE = 3_000  # pieces of text per label that the model is fitted on
PIECE_CHARS = 1_000
TEXT_PIECES = 20  # of one text; a longer text gives pieces from all over it
ROUNDS = 60
TEXTS_AT_ONCE = 250  # whose n-grams are laid out together; bounds the memory of a fit
TOXIC_SHARE = 0.4  # weight of the toxic texts in the fit, however many they are

_WORD = tokens.word_bytes(tokens.NOT_ALPHANUMERIC)


class Bags:
    """Texts as stretches of words, and words as bags of hashed n-grams."""

    def __init__(self, column: pa.Array):
        data, offsets = tokens.utf8(column)
        data = tokens.LOWER[data]
        words = tokens.Words(data, offsets, _WORD)
        _, example, self.word = np.unique(words.hashes, return_index=True, return_inverse=True)
        starts, lengths = words.starts[example], (words.ends - words.starts)[example]

        # <word> after <word>, so that prefixes and suffixes have n-grams of their own.
        ends = np.cumsum(lengths + 2)
        marked = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
        begins = ends - lengths - 2
        marked[begins], marked[ends - 1] = ord("<"), ord(">")
        inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        marked[inside + np.repeat(begins + 1, lengths)] = data[inside + np.repeat(starts, lengths)]
        bounds = np.r_[0, ends]
        grams, owners = [], []
        for n in NGRAMS:
            at = tokens.full_windows(bounds, n)
            grams.append((tokens.sequence_hashes(marked, n)[at] % np.uint64(BUCKETS)).astype(np.int32))
            owners.append((np.searchsorted(bounds, at, "right") - 1).astype(np.int32))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        self.gram = np.concatenate(grams)[order]
        self.n_grams = np.bincount(owner, minlength=len(example))
        self.gram_word = owner[order]

        place = np.arange(len(words)) - np.repeat(words.rows[:-1], np.diff(words.rows))
        self.first_word = np.flatnonzero(place % STRETCH == 0)
        self.stretch_words = np.diff(np.r_[self.first_word, len(words)])
        self.text = np.searchsorted(words.rows, self.first_word, "right") - 1
        self.n_texts = len(offsets) - 1

    def stretches(self, weight: np.ndarray) -> np.ndarray:
        """Per stretch, the mean over its words of the mean over their n-grams.
        A shorter stretch at the end of a text counts as filled up with nothing."""
        if not len(self.first_word):
            return np.zeros(0)
        per_word = np.bincount(self.gram_word, weight[self.gram], len(self.n_grams)) / self.n_grams
        return np.add.reduceat(per_word[self.word], self.first_word) / STRETCH

    def spread(self, per_stretch: np.ndarray) -> np.ndarray:
        """The transpose of ``stretches``: what each n-gram gets from the stretches."""
        per_word = np.bincount(self.word, np.repeat(per_stretch / STRETCH, self.stretch_words), len(self.n_grams))
        return np.bincount(self.gram, (per_word / self.n_grams)[self.gram_word], BUCKETS)


def fit(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; returns the log-odds that each
    n-gram adds and their bias. With one label only, every text gets 0.5 or less."""
    if len(set(toxic.tolist())) < 2:
        return np.zeros(BUCKETS), -4.0
    share = np.where(toxic == 1, TOXIC_SHARE / (toxic == 1).sum(), (1 - TOXIC_SHARE) / (toxic == 0).sum())
    groups = [slice(i, i + TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    groups = [(Bags(texts[g]), toxic[g], share[g]) for g in groups]
    random = np.random.default_rng(0)
    parts = [random.normal(0, 0.01, (BUCKETS, DIMENSIONS)), random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    speeds = [np.zeros_like(p) for p in parts]
    sides = np.array([-1.0, 1.0])
    for _ in range(ROUNDS):
        vectors, softmax, bias = parts
        weight, least = vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]
        per_gram, per_text = np.zeros(BUCKETS), 0.0
        for bags, label, part in groups:
            odds = bags.stretches(weight) + least
            worst = np.full(bags.n_texts, least - 100)
            np.maximum.at(worst, bags.text, odds)
            blame = np.exp(odds - worst[bags.text])  # all stretches alike at first, the worst one in the end
            blame /= np.bincount(bags.text, blame, bags.n_texts)[bags.text]
            push = blame * ((1 / (1 + np.exp(-worst)) - label) * part)[bags.text]
            per_gram += bags.spread(push)
            per_text += push.sum()
        slopes = [np.outer(per_gram, softmax @ sides), np.outer(vectors.T @ per_gram, sides), per_text * sides]
        # One step size for all vectors: n-grams of one text must not move as
        # fast as those that many toxic texts share, or the model learns texts by heart.
        for part, slope, speed, step in zip(parts, slopes, speeds, (1.0, 0.02, 0.02)):
            speed *= 0.9
            speed += slope
            part -= step * speed / (np.abs(speed).max() + 1e-12)
        parts[0] *= 0.999
    vectors, softmax, bias = parts
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", per_label: int = SAMPLE) -> tuple[np.ndarray, float]:
    """A model of ``labelled`` texts (label 0 or 1), fitted on the driver on about
    ``per_label`` pieces of each label, from texts of any length. Null labels and texts are left out."""
    sample = labelled_texts(labelled.where(F.col(toxic).isin(0, 1)), toxic, text, per_label, PIECE_CHARS, TEXT_PIECES)
    return fit(pa.array(sample["piece"], pa.string()), sample["label"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` plus ``score``, the probability that the text is toxic. Whole texts are
    read; null texts and texts without words get the score of the bias alone. A
    column that is already named ``score`` is replaced."""
    docs = docs.drop(score)
    weight, bias = model
    shared = docs.sparkSession.sparkContext.broadcast((weight.astype(np.float32), bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value
        for batch in tokens.pieces(batches, text, 1_000_000):
            bags = Bags(batch.column(text))
            odds = np.full(bags.n_texts, -np.inf)
            np.maximum.at(odds, bags.text, bags.stretches(weight) + bias)
            odds[np.isneginf(odds)] = bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], names=[*batch.schema.names, score])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scored, f"{fields}, `{score}` double")


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> tuple[np.ndarray, float]:
    """A model of the documents that ``labels`` (0 or 1 by id) covers. No more labels are
    drawn than the fit has pieces of text."""
    few = few_labels(labels.where(F.col(toxic).isin(0, 1)), doc_id, toxic, SAMPLE)
    return fit_toxicity(docs.select(doc_id, text).join(few, doc_id), text, toxic)


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw a fifth of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(~held_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
