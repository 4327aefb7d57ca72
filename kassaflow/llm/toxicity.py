"""Toxicity of texts, by a recurrent network that reads overlapping windows of words.

A word's inputs tell how often the word itself, and its first and last few
characters, occur in toxic rather than clean labelled texts.  While the network
learns, it is often shown a word by its last characters alone; so inflected,
misspelt and disguised forms of a known word are recognised.  A bidirectional gated network with attention
pooling (see ``gated_network``) scores every window, and a logistic model turns
the scores of all windows into that of the text.

Null and empty texts have no words and get the score of an empty window.  Rows
are scored by themselves, so repeated rows get equal scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kassaflow.llm import gated_network as net
from kassaflow.llm.memory import thrifty
from kassaflow.llm.words import hash_texts, text_slices

#: Labelled texts that the model is fitted on at most, and their length in characters at most.
SAMPLE, SAMPLE_CHARS = 6_000, 50_000
WINDOW, STRIDE, HIDDEN = 40, 20, 8
#: First bytes of a word that are inputs of their own, and last bytes, below zero.
PARTS = (4, 6, 8, -4, -5, -7)
#: The input that a word disguised at its start still has, and the share of words that the network learns from by it alone.
FIRST, UNSEEN = 4, 0.3
BUCKETS = 1 << 20
#: Texts whose inputs are held at once while fitting.
SLICE = 50
#: A run of characters counts as so many texts of the usual rate, besides those it occurs in.
PRIOR = 3.0
#: Words are letters, digits and apostrophes; other ASCII characters part them.
PARTED = np.array([c < 128 and not (chr(c).isalnum() or chr(c) == "'") for c in range(256)])


class Model(NamedTuple):
    """Inputs by bucket, weights of the network, and of the model over a text's windows."""

    odds: np.ndarray
    network: net.Weights
    text: np.ndarray


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word (words, inputs), and the first word of each text."""
    hashes, _, _, bounds = hash_texts(texts, PARTED, PARTS)
    salt = np.arange(hashes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes ^ salt) % np.uint64(BUCKETS)).astype(np.int32), bounds


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of every window; a text without words has one window."""
    sizes = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    of = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[of] + nth * STRIDE
    return start, np.minimum(start + WINDOW, bounds[of + 1]), of


def _odds(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """How much likelier a text is toxic given a bucket, as a difference of logits."""
    share = (toxic + PRIOR * rate) / (toxic + clean + PRIOR)
    return (np.log(share / (1 - share)) - np.log(rate / (1 - rate))).astype(np.float32)


def _text_features(logits: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Per text: highest window logit, expected number of toxic windows, number of windows, one."""
    top = np.full(n, -50.0)
    np.maximum.at(top, of, logits)
    likely = np.bincount(of, 1 / (1 + np.exp(-logits)), n)
    return np.stack([top, np.log1p(likely), np.log(np.bincount(of, minlength=n)), np.ones(n)], 1)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic model, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), grad)
    return w


def fit(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Learn from whole labelled texts.  What a text's own label adds to its inputs is taken off while training."""
    y = toxic.astype(np.float32)
    rate = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    parts = [(i, *_buckets(texts[i : i + SLICE])) for i in range(0, len(texts), SLICE)]
    seen = np.zeros((2, BUCKETS), np.float32)
    for i, buckets, bounds in parts:
        for j, label in enumerate(toxic[i : i + SLICE].astype(int)):
            seen[label, np.unique(buckets[bounds[j] : bounds[j + 1]])] += 1
    odds = _odds(seen[1], seen[0], rate)
    if len(y) < 10 or not 0 < y.sum() < len(y):
        return Model(odds, net.new_weights(1 + len(PARTS), HIDDEN), np.array([0.0, 0.0, 0.0, np.log(rate / (1 - rate))]))

    def inputs(i: int, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        own = np.repeat(y[i : i + SLICE], np.diff(bounds))[:, None]
        return _odds(seen[1][buckets] - own, seen[0][buckets] - (1 - own), rate)

    windows, rng = [], np.random.default_rng(7)
    for part in parts:
        x, label = inputs(*part), y[part[0] : part[0] + SLICE]
        start, end, of = _windows(part[2])
        # the window with most signs of toxicity, of toxic and clean texts alike, and others of clean ones at random
        signs = np.concatenate([[0.0], np.cumsum(np.maximum(x.max(1) - 1, 0), dtype=np.float64)])
        order = np.lexsort((signs[start] - signs[end], of))
        first = order[np.flatnonzero(np.diff(of[order], prepend=-1))]
        some = np.concatenate([first, rng.permutation(np.flatnonzero(label[of] == 0))[: len(label)]])
        windows.append((*_take(x, start[some], end[some]), label[of[some]]))
    x, on, label = (np.concatenate(w) for w in zip(*windows, strict=True))
    hidden = rng.random(x.shape[:2]) < UNSEEN  # 0 is what an unknown word gives
    x[hidden] *= np.arange(x.shape[2]) == FIRST
    network = net.train(x, on, label, np.where(label > 0, 0.5 / label.mean(), 1.0).astype(np.float32), HIDDEN)
    # each text as it is, and as if all its words were disguised
    features = [[], []]
    for part in parts:
        x = inputs(*part)
        features[0].append(_read_windows(x, part[2], network))
        x *= np.arange(x.shape[1]) == FIRST
        features[1].append(_read_windows(x, part[2], network))
    return Model(odds, network, _logistic(np.concatenate(features[0] + features[1]), np.concatenate([y, y])))


def _read_windows(inputs: np.ndarray, bounds: np.ndarray, network: net.Weights) -> np.ndarray:
    """Features of each text from the scores of all its windows."""
    start, end, of = _windows(bounds)
    return _text_features(_logits(net.project(inputs, network), start, end, network), of, len(bounds) - 1)


def _take(inputs: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows (windows, steps, inputs) and their mask."""
    at = start[:, None] + np.arange(WINDOW)
    on = at < end[:, None]
    padded = inputs if len(inputs) else np.zeros((1, inputs.shape[1]), inputs.dtype)
    return padded[np.where(on, at, 0)], on


def _logits(projected: np.ndarray, start: np.ndarray, end: np.ndarray, network: net.Weights, size: int = 1024) -> np.ndarray:
    parts = []
    for i in range(0, len(start), size):
        x, on = _take(projected, start[i : i + size], end[i : i + size])
        parts.append(net.logits(x.transpose(1, 0, 2), on.T, network))
    return np.concatenate(parts).astype(np.float64)


def score_texts(texts: list[bytes], model: Model) -> np.ndarray:
    """Probability of toxicity of each text."""
    buckets, bounds = _buckets(texts)
    return 1 / (1 + np.exp(-np.clip(_read_windows(model.odds[buckets], bounds, model.network) @ model.text, -30, 30)))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``SAMPLE`` labelled rows, the first by hash of the id, that are not held out."""
    some = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    rows = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(some), "doc_id")

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("doc_id")
            model = fit(table["text"].cast(pa.binary()).to_pylist(), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))], pa.binary())], names=["model"])

    # the sample is bounded, and a task gives its memory back
    found = rows.repartition(1).mapInArrow(thrifty(fit_all), "model binary").collect()
    return Model(*pickle.loads(found[0].model)) if found else fit([], np.zeros(0))


def held_out(doc_id) -> F.Column:
    """Whether a row's label is kept for testing: a fifth of the ids."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic."""
    columns = [c for c in docs.columns if c.lower() != "toxicity"]
    docs = docs.select(*columns)
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_slices(batch, text_col, 1 << 18):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score_texts(texts, model))], names=[*columns, "toxicity"])

    return docs.mapInArrow(thrifty(run), schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
