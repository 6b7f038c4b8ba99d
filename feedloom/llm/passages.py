"""Removing word passages that an earlier document already has, by suffix automata.

The runs of windows that may repeat are dealt out by content, so each task
holds one shard of the corpus. It grows a suffix automaton from the shard's
documents in order of id. Each document first streams through the automaton of
those before it, which gives the length of the longest match at every word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import tokens
from feedloom.llm.repeats import Runs, Unit, spans_of, with_repeats

WINDOW = 13

_WORD = tokens.word_bytes(tokens.SPACES)
_BLANKS = bytes(0x20 if i in tokens.SPACES else i for i in range(256))


class SuffixAutomaton:
    """The smallest automaton that accepts every part of the sequences added to it."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the shorter matches of ``target`` that end here."""
        copy = self._state(self.length[state] + 1, self.link[target], self.steps[target].copy())
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        steps, link, length = self.steps, self.link, self.length
        last = 0
        for word in sequence:
            target = steps[last].get(word)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._split(last, word, target)
                continue
            new = self._state(length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = link[state]
            if state >= 0:
                target = steps[state][word]
                link[new] = target if length[target] == length[state] + 1 else self._split(state, word, target)
            last = new

    def match_lengths(self, sequence: list[int]) -> list[int]:
        """For each word, the length of the longest known part that ends with it."""
        steps, link, length = self.steps, self.link, self.length
        state = matched = 0
        found = []
        for word in sequence:
            while state and word not in steps[state]:
                state = link[state]
                matched = length[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            found.append(matched)
        return found


def known_windows(runs: Runs, window: int = WINDOW) -> np.ndarray:
    """Per window of ``runs``, whether a document with a smaller id has it."""
    known = np.zeros(int(runs.counts.sum()), bool)
    first = (np.cumsum(runs.counts) - runs.counts).tolist()
    bounds, groups, docs = runs.offsets.tolist(), runs.groups.tolist(), runs.docs.tolist()
    words = runs.tokens.tolist()
    group, doc, waiting, automaton = None, None, [], SuffixAutomaton()
    for i in range(len(groups)):
        sequence = words[bounds[i] : bounds[i + 1]]
        if groups[i] != group:
            group, doc, waiting, automaton = groups[i], docs[i], [], SuffixAutomaton()
        elif docs[i] != doc:
            for earlier in waiting:
                automaton.add(earlier)
            doc, waiting = docs[i], []
        if len(automaton.length) > 1:
            lengths = automaton.match_lengths(sequence)
            known[first[i] : first[i] + len(sequence) - window + 1] = [n >= window for n in lengths[window - 1 :]]
        waiting.append(sequence)
    return known


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokens.Words(*tokens.utf8(column), _WORD)
    return words.hashes, words.rows


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` plus the word ranges (``repeats``: array of ``start``, ``end``) covered by
    windows of ``window`` words that a document with a smaller id also has. Words
    are runs of non-blank characters, unchanged. All windows are judged on the
    input. Null, empty and short texts have none. For ids, see
    ``repeats.with_repeats``.
    """
    words = Unit(window=window, anchor=(window + 2) // 3, read=_words, width="uint64", within_document=False)
    return with_repeats(docs, doc_id, text, words, partial(known_windows, window=window))


def without_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` plus, as struct ``rest``, each text's number of words (``n_words``), how
    many of them an earlier document has (``n_removed``), the kept words joined
    by a space (``kept``), and the text without the removed passages and the
    blanks that follow them (``text``; null stays null)."""
    found = repeated_passages(docs.drop("rest"), doc_id, text, window)
    names = [c for c in found.columns if c != "repeats"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields if f.name != "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            data, offsets = tokens.utf8(batch.column(text))
            words = tokens.Words(data, offsets, _WORD)
            removed, kept, rest = [], [], []
            present = batch.column(text).is_valid().to_pylist()
            for row, (starts, ends) in enumerate(spans_of(batch.column("repeats"))):
                first, last = int(words.rows[row]), int(words.rows[row + 1])
                begin, end = int(offsets[row]), int(offsets[row + 1])
                removed.append(int((ends - starts).sum()))
                places = [begin, *[int(words.starts[first + b]) if first + b < last else end for b in ends.tolist()]]
                parts = [data[a:b].tobytes() for a, b in zip(places, [*words.starts[first + starts].tolist(), end])]
                kept.append(b" ".join(w for w in b" ".join(parts).translate(_BLANKS).split(b" ") if w).decode())
                rest.append(b"".join(parts).decode() if present[row] else None)
            struct = pa.StructArray.from_arrays(
                [pa.array(np.diff(words.rows), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(rest, pa.string())],
                names=["n_words", "n_removed", "kept", "text"],
            )
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], struct], names=[*names, "rest"])

    return found.mapInArrow(cut, f"{schema}, rest struct<n_words: long, n_removed: long, kept: string, text: string>")


def removed_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words an earlier document already has in a
    passage of 13 or more, and a digest of the others."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_passages(docs).selectExpr("doc_id", "rest.n_words", "rest.n_removed", "sha2(rest.kept, 256) AS kept_sha256")
