"""The texts that fit each query best, by the terms they share.

A term weighs more the fewer texts hold it, and counts more in a text the more
often it occurs there and the shorter the text is.  Terms are runs of letters
and digits; ASCII letters count in lower case, and every character beyond ASCII
is a letter.

Counts of all texts come first.  Then every task searches its own texts, some at
a time, with the best position algorithm.  Each term has a list of texts, those
with the highest impact first.  Lists are read side by side.  A text met in one
of them is looked up in all at once, which also tells its place there; a list's
best position is the end of the stretch from its top in which every text has been
met.  No text not met yet can score more than the impacts there add up to, so the
search ends once the last text to be given out scores more than that.  Texts that
might tie are still read.  What a task has found so far holds for its next texts
too, and the best of all tasks are ranked in the end.

Queries are sent to the tasks in blocks, each of which reads the texts anew, so
any number of them can be asked.  Null and blank queries find nothing, null and
blank texts and those without an id are never found.  Texts are read whole.  Of
equal scores, the smaller id goes first; rows that repeat an id are texts of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassaflow.llm.words import hash_texts, text_slices
from kassaflow.sinks.stage import stage

#: Queries asked at once, and bytes of their texts after which a block is full.
BLOCK, BLOCK_BYTES = 1_000, 1 << 20
#: Impacts (terms times texts) that a task holds at once.
CELLS = 1 << 22
#: Texts read first from every list; each round reads twice as many as the one before.
STEP = 16
PARTED = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _blocks(queries: DataFrame, query_id: str, text_col: str) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, held = [], [], 0
    for key, text in queries.select(query_id, text_col).toLocalIterator():
        ids.append(key)
        texts.append((text or "").encode())
        held += len(texts[-1])
        if len(ids) >= BLOCK or held >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


class Terms:
    """The distinct terms of a block of queries, found among many words at once."""

    def __init__(self, texts: list[bytes]) -> None:
        words, _, _, bounds = hash_texts(texts, PARTED)
        self.known, slots = np.unique(words, return_inverse=True)
        self.queries = [np.unique(slots[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.may = np.zeros(1 << 20, bool)
        self.may[self.known >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are terms of the queries, and the number of each."""
        some = np.flatnonzero(self.may[words >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.known, words[some]), len(self.known) - 1)
        hit = self.known[slot] == words[some]
        return some[hit], slot[hit]


def count_terms(docs: DataFrame, terms: Terms) -> tuple[int, int, np.ndarray]:
    """Texts with a term, terms of all texts, and for each of ``terms`` the texts that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms.known) + 2, np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch, "text"):
                words, _, _, bounds = hash_texts(texts, PARTED)
                at, slot = terms.find(words)
                pairs = np.unique((np.searchsorted(bounds, at, side="right") - 1) * len(terms.known) + slot)
                held[2:] += np.bincount(pairs % len(terms.known), minlength=len(terms.known))
                held[:2] += (np.diff(bounds) > 0).sum(), len(words)
        slot = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(held[slot])], names=["slot", "n"])

    total = np.zeros(len(terms.known) + 2, np.int64)
    for slot, n in docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():  # as many rows as the block has terms
        total[slot] = n
    return int(total[0]), int(total[1]), total[2:]


class Lists:
    """Impact lists of some texts: for each term the texts that hold it, highest impact first."""

    def __init__(self, of: np.ndarray, slot: np.ndarray, impact: np.ndarray, texts: int, terms: int) -> None:
        self.impact = np.zeros((terms, texts), np.int32)
        self.impact[slot, of] = impact
        order = np.lexsort((of, -impact, slot))
        self.text = of[order]
        self.bounds = np.searchsorted(slot[order], np.arange(terms + 1))


def best_positions(lists: Lists, slots: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``top``, the scores and ids of the best ``k`` texts found before, with those of ``lists`` taken in."""
    some = (lists.bounds[slots + 1] > lists.bounds[slots]) & (weights > 0)
    slots, weights = slots[some], weights[some]
    at, end = lists.bounds[slots], lists.bounds[slots + 1]
    impact, met, step = lists.impact[slots], np.zeros(len(ids), bool), STEP
    while True:
        live = at < end
        ahead = impact[live, lists.text[at[live]]] @ weights[live] if live.any() else 0
        if not live.any() or (len(top[0]) == k and top[0][-1] > ahead):
            return top
        new = np.zeros(len(ids), bool)
        for a, b in zip(at[live], end[live], strict=True):
            new[lists.text[a : min(b, a + step)]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores = np.concatenate([top[0], weights @ impact[:, new]])
        names = np.concatenate([top[1], ids[new]])
        best = np.lexsort((names, -scores))[:k]
        top = scores[best], names[best]
        for i in np.flatnonzero(live):
            rest = met[lists.text[at[i] : end[i]]]
            at[i] = end[i] if rest.all() else at[i] + rest.argmin()
        step *= 2


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query id, rank, id, score): the ``k`` texts of ``docs`` with the highest scores for each of ``queries``, those with score 0 left out."""
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id].dataType
    found = [_search_block(docs, ids, texts, k).select("no", "rank", "id", "score").join(
        F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(ids)), f"no long, query {kind.simpleString()}")), "no")
        for ids, texts in _blocks(queries, query_id, query_text)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"{query_id} {kind.simpleString()}, rank int, {id_col} long, score long")
    if len(found) > 1:  # a block's findings are written before the next is read
        found = [stage(f, "found") for f in found]
    return reduce(DataFrame.union, found).select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _search_block(docs: DataFrame, ids: list, texts: list[bytes], k: int) -> DataFrame:
    terms = Terms(texts)
    n_texts, n_terms, held = count_terms(docs, terms) if len(terms.known) else (0, 0, np.zeros(0, np.int64))
    weights = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * held + 1))).astype(np.int64)
    asked = [(slots, weights[slots] * counts) for slots, counts in terms.queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for batch in batches:
            own = batch.column("id").to_numpy()
            for first, last, some in text_slices(batch, "text", 1 << 21):
                words, _, _, bounds = hash_texts(some, PARTED)
                at, slot = terms.find(words)
                pairs, tf = np.unique((np.searchsorted(bounds, at, side="right") - 1) * len(terms.known) + slot, return_counts=True)
                of, slot = pairs // len(terms.known), pairs % len(terms.known)
                length = 75 + 25 * np.diff(bounds)[of] * n_texts // n_terms
                impact = 1_000_000_000 * tf // (1000 * tf + 12 * length)
                size = max(1, CELLS // len(terms.known))
                for a in range(0, last - first, size):
                    b = min(a + size, last - first)
                    part = slice(*np.searchsorted(of, (a, b)))
                    lists = Lists(of[part] - a, slot[part], impact[part], b - a, len(terms.known))
                    tops = [best_positions(lists, *query, own[first + a : first + b], top, k) for query, top in zip(asked, tops, strict=True)]
        no = np.repeat(np.arange(len(tops)), [len(t[0]) for t in tops])
        score, key = (np.concatenate([t[i] for t in tops]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(no), pa.array(key), pa.array(score)], names=["no", "id", "score"]).filter(pa.array(score > 0))

    def best(rows: DataFrame, *key: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)

    if not n_terms:
        return docs.sparkSession.createDataFrame([], "no long, rank int, id long, score long")
    rows = docs.mapInArrow(run, "no long, id long, score long").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    return best(best(rows, "no", "part").drop("rank"), "no")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
