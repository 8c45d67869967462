"""Toxicity of whole texts by a recurrent network over overlapping windows.

Every text is cut into windows that overlap by a quarter.  The network of ``gru``
scores all of them.  A passage is ``PASSAGE`` windows in a row (or a shorter text's
windows); the text's score is a logistic function of its worst passage's mean
logit, so clean text around a passage does not thin it out.

The network is trained on the driver from a bounded sample of the labelled
documents (``SAMPLE_DOCS``, the first by a hash of their ids, with up to
``SAMPLE_WINDOWS`` windows each); the logistic function is fitted on their whole
texts.  Scoring covers every window of every text.

Defined results: a text without words, or a null text, is one window with an
empty word; without any label the score is the untrained network's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.llm import gru
from paybatch.session import materialize, ship_package

WINDOW = 64
STRIDE = 48
PASSAGE = 3
SAMPLE_DOCS = 4000
SAMPLE_WINDOWS = 6
TRAINING_STEPS = 240
THRESHOLD = 0.7
#: Words whose input vectors a task remembers.
MAX_WORDS = 150_000
#: Characters of text, and then windows, that are worked on at once.
SLICE_CHARS = 1 << 19
SLICE_WINDOWS = 1024


@dataclass(frozen=True)
class Model:
    """The network's parameters and the line from the worst passage to a text's logit."""

    parameters: dict[str, np.ndarray]
    slope: float = 1.0
    intercept: float = 0.0


def window_starts(n_words: int) -> range:
    return range(0, max(n_words - (WINDOW - STRIDE), 1), STRIDE)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
        text_col: str = "text", steps: int = TRAINING_STEPS) -> Model:
    """A model for ``labels[label_col]`` (0 or 1), from a bounded sample of the labelled documents."""
    ship_package(docs.sparkSession)
    sample = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, label in zip(batch["id"], batch["text"], batch["label"]):
                words = (text or "").split()
                starts = np.random.default_rng(abs(int(key))).permutation(window_starts(len(words)))
                rows += [(key, label, " ".join(words[s:s + WINDOW])) for s in starts[:SAMPLE_WINDOWS]]
            yield pd.DataFrame(rows, columns=["id", "label", "window"])

    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(materialize(sample)), "id"))
    rows = (texts.mapInPandas(cut, "id long, label int, window string")
            .toPandas().sort_values(["id", "window"], ignore_index=True))
    windows = [w.split() or [""] for w in rows["window"]]
    parameters = gru.train(windows, rows["label"].to_numpy(), steps)
    if not windows:
        return Model(parameters)
    shared = docs.sparkSession.sparkContext.broadcast(Model(parameters))

    def worst(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "logit": scorer.worst_passages(batch["text"].tolist())})

    passages = texts.mapInPandas(worst, "label int, logit double").toPandas()
    return Model(parameters, *_fit_line(passages["logit"].to_numpy(), passages["label"].to_numpy()))


def score_column(spark: SparkSession, text: Column, model: Model) -> Column:
    """The score, between 0 and 1, of the texts in a column."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer.scores(texts.tolist()))

    return scored(text)


class Scorer:
    """Scores texts and remembers the input vectors of their words."""

    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def scores(self, texts: list[str | None]) -> np.ndarray:
        logits = self.model.slope * self.worst_passages(texts) + self.model.intercept
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))

    def worst_passages(self, texts: list[str | None]) -> np.ndarray:
        """The highest mean logit of a passage in each text."""
        out, part, chars = [], [], 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= SLICE_CHARS:
                out.append(self._worst(part))
                part, chars = [], 0
        return np.concatenate([np.empty(0), *out, self._worst(part)])

    def _worst(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        words = [text.split() or [""] for text in texts]
        starts = [window_starts(len(w)) for w in words]
        return highest_runs(self._logits(words, starts), np.array([len(s) for s in starts]), PASSAGE)

    def _logits(self, texts: list[list[str]], starts: list[range]) -> np.ndarray:
        """Logits of the windows at ``starts`` of each text, in order."""
        words = [word for text in texts for word in text]
        number = {word: i for i, word in enumerate(dict.fromkeys(words))}
        numbers = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
        gates = gru.gate_inputs(self.model.parameters, self._vectors(list(number)))
        ends = np.cumsum([len(text) for text in texts])
        begins = np.concatenate(([0], ends[:-1]))
        at = np.concatenate([begin + np.asarray(s) for begin, s in zip(begins.tolist(), starts)])
        lengths = np.minimum(np.repeat(ends, [len(s) for s in starts]) - at, WINDOW)
        logits = np.empty(len(at))
        order = np.argsort(-lengths, kind="stable")  # windows of like length share their steps
        for a in range(0, len(order), SLICE_WINDOWS):
            some = order[a:a + SLICE_WINDOWS]
            places = np.minimum(at[some] + np.arange(lengths[some[0]])[:, None], len(numbers) - 1)
            logits[some] = gru.forward(self.model.parameters, gates[numbers[places]], lengths[some])
        return logits

    def _vectors(self, words: list[str]) -> np.ndarray:
        """Input vectors of distinct words."""
        if len(self.row) > MAX_WORDS:
            self._forget()
        new = [word for word in words if word not in self.row]
        if new:
            known = len(self.row)
            self.row.update(zip(new, range(known, known + len(new))))
            while len(self.vectors) < len(self.row):
                self.vectors = np.concatenate((self.vectors, np.empty_like(self.vectors)))
            self.vectors[known:len(self.row)] = gru.Words.of(new).vectors(self.model.parameters["table"])
        return self.vectors[np.fromiter(map(self.row.__getitem__, words), dtype=np.int64, count=len(words))]

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.vectors = np.empty((1 << 14, gru.INPUT), dtype=np.float32)


def highest_runs(values: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The highest mean of ``size`` neighbours (all, if fewer) in each stretch of ``counts`` values."""
    sums = np.concatenate(([0.0], np.cumsum(values)))
    ends = np.cumsum(counts)
    sizes, at = np.repeat(np.minimum(counts, size), counts), np.arange(len(values))
    last = np.minimum(at + sizes, np.repeat(ends, counts))
    # a run that would leave its stretch is moved back into it
    return np.maximum.reduceat((sums[last] - sums[last - sizes]) / sizes, ends - counts)


def _fit_line(logits: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one value, by Newton's method."""
    x = np.stack((logits, np.ones_like(logits)), axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        # a weak pull towards the network's own logit keeps separable samples finite
        slope = x.T @ (labels - p) - 0.1 * (line - [1.0, 0.0])
        line = line + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(line[0]), float(line[1])
