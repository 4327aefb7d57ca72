"""Passages that several documents share, found by their paragraphs and clustered for removal.

Every run of ``LENGTH + SPREAD - 1`` words is a paragraph, whichever word it
starts with.  Its MinHash is the least hash among its shingles of ``LENGTH``
words, and this one value is its band: equal paragraphs always collide, wherever
they were pasted.  Paragraphs that overlap mostly have the same MinHash, so a text
gives about two for every ``SPREAD`` words.  A passage of 50 words or more that is
similar to another by 0.8 or more (Jaccard, of five-word shingles) differs in so few
places that one of its paragraphs is unchanged; so none is missed.

The shingles where paragraphs collide are then followed to both sides, word by
word, against another occurrence, over one or two changed words where equal ones
follow.  That tells the whole passage, and those shorter than ``LEAST`` words are
dropped.  Passages whose texts were found in each other form a graph, whose connected
components are the clusters.

The first occurrence of a text (by document id and place) stays, the others are to
be removed.  What only one document repeats is no shared passage.  Null, empty and
short texts have no paragraphs, and long ones are read whole.  Rows that repeat a
document id are one document, and rows without an id are left out.  Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.components import connected
from kassaflow.llm.words import hash_texts, shingles, text_slices
from kassaflow.sinks.stage import stage

#: Words of the shingles that are hashed, and how many of them a paragraph has.
LENGTH, SPREAD = 14, 12
#: Words of a passage: 50, less those after a change close to its end.
LEAST = 45
SHINGLE = 5
#: Document ids that are sent to every executor, of 8 bytes each, and shared shingles, of up to 56 bytes.
MOST_KEYS, MOST_SHARED = 500_000, 50_000
#: Words beside a run of paragraphs that may belong to its passage.
MARGIN = 50
#: Words inside a run where the comparison starts.
INSIDE = 10
#: Surroundings that are sent to every executor, of ``4 * (INSIDE + MARGIN)`` bytes each.
MOST_MARGINS = 50_000
SPAN = ("start", "end", "removed", "first")
ORIGIN = "struct<id: long, start: long>"
#: Words to skip in either text where they differ, fewest first.
SKIPS = ((1, 1), (0, 1), (1, 0), (2, 2), (0, 2), (2, 0), (1, 2), (2, 1))
#: A place is a word's number and its place in code points, in the lower bits.
POINT_BITS = 32


def paragraph_minima(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the shingles that are the MinHash of a paragraph of the text."""
    if len(words) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = shingles(words, LENGTH)
    near = np.lib.stride_tricks.sliding_window_view(value, min(SPREAD, len(value)))
    at = np.unique(near.argmin(1) + np.arange(len(near)))
    return at, value[at]


def _places(text: bytes, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the words of a text start and end."""
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    number = np.arange(len(first)) << POINT_BITS
    return number | points[first], (number + (1 << POINT_BITS)) | points[end]


def _occurrences(docs: DataFrame) -> DataFrame:
    """(id, start, end, digest) of the MinHash shingle of every paragraph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_slices(batch, "text"):
                words, first, end, bounds = hash_texts(texts)
                begins, of, found = np.cumsum([0] + [len(t) + 1 for t in texts]), [], [[], [], []]
                for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    at, digest = paragraph_minima(words[lo:hi])
                    if len(at):
                        starts, ends = _places(texts[i], first[lo:hi] - begins[i], end[lo:hi] - begins[i])
                        of.append(np.full(len(at), i))
                        for held, new in zip(found, (starts[at], ends[at + LENGTH - 1], digest.view(np.int64)), strict=True):
                            held.append(new)
                if of:
                    ids = batch.column("id").slice(a, b - a).take(pa.array(np.concatenate(of)))
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(f)) for f in found)], names=["id", "start", "end", "digest"])

    return docs.mapInArrow(run, "id long, start long, end long, digest long")


def _sent_if_few(keys: DataFrame, most: int = MOST_KEYS) -> DataFrame:
    """``keys`` for a join: sent to every executor if few, so that the other side, hot keys and all, need not move."""
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with repeated text: its passages (start, end, cluster, removed), places in code points; those of one verdict that touch are one."""
    docs = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    some = _occurrences(docs)
    shared = stage(some.groupBy("digest").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("digest"), "shared")
    found = stage(some.join(_sent_if_few(shared, MOST_SHARED), "digest"), "found")
    place = F.struct("id", "start", "end")
    ends = found.groupBy("digest").agg(F.min(place).alias("one"), F.max(place).alias("last"))
    found = found.join(_sent_if_few(stage(ends, "ends"), MOST_SHARED), "digest").withColumn("removed", F.expr("id != one.id or start >= one.end"))
    other = F.when(F.col("removed"), F.col("one")).otherwise(F.col("last")).alias("other")
    found = found.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "removed", other))).alias("spans"))
    # what moved was slim; the rest follows from it
    first = lambda x: F.when(x["removed"], F.struct(x["other"]["id"], x["other"]["start"])).otherwise(F.struct(F.col("id"), x["start"]))
    found = found.withColumn("spans", F.transform("spans", lambda x: F.struct(
        x["start"], x["end"], x["removed"], first(x).cast(ORIGIN).alias("first"), x["other"].alias("head"), x["other"].alias("tail"))))
    runs = stage(_joined(found, "head", "tail"), "runs")
    whole = _joined(_followed(docs, runs).groupBy("id").agg(F.sort_array(F.collect_set(F.struct(*SPAN))).alias("spans"))).where(F.expr(f"(end >> {POINT_BITS}) - (start >> {POINT_BITS}) >= {LEAST}"))
    passages = whole.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(*SPAN))).alias("all"))
    # what has an earlier occurrence goes, also if some of its paragraphs are the first of their kind
    inside = lambda p: F.exists("all", lambda q: q["removed"] & (q["start"] <= p["start"]) & (q["end"] >= p["end"]))
    passages = stage(passages.select("id", F.inline(F.filter("all", lambda p: p["removed"] | ~inside(p)))), "passages")
    point = lambda c: F.col(c).bitwiseAND((1 << POINT_BITS) - 1).alias(c)
    named = _clustered(passages).groupBy("id").agg(F.sort_array(F.collect_list(F.struct(point("start"), point("end"), "removed", "cluster"))).alias("passages"))
    return named.select(F.col("id").alias(id_col), "passages")


def _clustered(passages: DataFrame) -> DataFrame:
    """Passages with their ``cluster``: a passage is linked with that which holds the first occurrence of its beginning."""
    passages = passages.withColumn("node", F.xxhash64("id", "start"))
    origin = passages.select(F.col("id").alias("other_id"), F.col("start").alias("low"), F.col("end").alias("high"), F.col("node").alias("b"))
    links = passages.where("removed").join(origin, F.expr("first.id = other_id and first.start >= low and first.start < high")).select(F.col("node").alias("a"), "b")
    return passages.join(connected(links), "node", "left").withColumn("cluster", F.coalesce("component", "node"))


def _joined(grouped: DataFrame, *ends: str) -> DataFrame:
    """Of each document's ``spans``, those that overlap and share a verdict joined to one; of ``ends``, the first span's head and the last one's tail."""
    last = lambda done: F.element_at(done, -1)

    def grown(done: F.Column, x: F.Column) -> F.Column:
        old = last(done)
        tail = [F.when(x["end"] > old["end"], x["tail"]).otherwise(old["tail"]).alias("tail")] if ends else []
        return F.struct(old["start"].alias("start"), F.greatest(old["end"], x["end"]).alias("end"), x["removed"].alias("removed"),
                        old["first"].alias("first"), *[old["head"].alias("head") for _ in tail], *tail)

    def joined(verdict: bool) -> F.Column:
        some = F.filter("spans", lambda x: x["removed"] == F.lit(verdict))
        return F.aggregate(
            some, F.slice(some, 1, 1),
            lambda done, x: F.when(x["start"] <= last(done)["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown(done, x))))
            .otherwise(F.concat(done, F.array(x))))

    return grouped.select("id", F.inline(F.concat(joined(False), joined(True))))


def shared_words(own: list[int], other: list[int]) -> int:
    """Words at the start of ``own`` that ``other`` starts with too, one or two changed ones included where equal ones follow."""
    i = j = 0
    while True:
        while i < len(own) and j < len(other) and own[i] == other[j]:
            i, j = i + 1, j + 1
        for a, b in SKIPS:
            ahead = own[i + a : i + a + SHINGLE]
            if len(ahead) == SHINGLE and ahead == other[j + b : j + b + SHINGLE]:
                i, j = i + a, j + b
                break
        else:
            return i


def _followed(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Two halves for each of the ``runs`` of paragraphs, which reach as far to their side as the text is like the other occurrence."""
    # a place is twice the start for what lies before it, and twice the end and one for what lies behind it
    before, behind = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    side = lambda own, key, at: F.struct(own.alias("place"), F.col(key).alias("other_id"), at.alias("other_place"))
    edges = runs.select("id", *SPAN, F.explode(F.array(
        side(before("start"), "head.id", before("head.start")), side(behind("end"), "tail.id", behind("tail.end")))).alias("x")).select("id", *SPAN, "x.*")
    others = edges.select(F.col("other_id").alias("id"), F.col("other_place").alias("place")).distinct()
    asked = edges.select("id", "place").union(others).groupBy("id").agg(F.collect_set("place").alias("places"))  # bounded by the text's own length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, places, text in zip(*(batch.column(c).to_pylist() for c in ("id", "places")), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                words, first, end, _ = hash_texts([text])
                words, (first, end) = words.astype(np.uint32), _places(text, first, end)
                for place in places:
                    w = int(np.searchsorted(first, place // 2))
                    if place % 2:
                        some = slice(max(0, w - INSIDE), w + MARGIN)
                        near, reach = words[some], end[some]
                    else:
                        some = slice(max(0, w - MARGIN), w + INSIDE)
                        near, reach = words[some][::-1], first[some][::-1]
                    out.append((key, place, near.tobytes(), reach.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)], names=["id", "place", "near", "reach"])

    asked = stage(asked, "edges")
    docs = docs.join(_sent_if_few(asked.select("id")), "id", "left_semi")
    margins = stage(docs.join(asked, "id").select("id", "places", "text").mapInArrow(cut, "id long, place long, near binary, reach binary"), "margins")
    theirs = margins.join(others, ["id", "place"], "left_semi").select(
        F.col("id").alias("other_id"), F.col("place").alias("other_place"), F.col("near").alias("other_near"))
    pairs = edges.join(_sent_if_few(theirs, MOST_MARGINS), ["other_id", "other_place"]).join(margins, ["id", "place"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, end = (batch.column(c).to_numpy() for c in ("start", "end"))
            middle, behind = (start + end) // 2, batch.column("place").to_numpy() % 2 == 1
            start, end = np.where(behind, middle, start), np.where(behind, end, middle)
            for i, (place, near, other, reach) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "near", "other_near", "reach")), strict=True)):
                n = shared_words(np.frombuffer(near, np.uint32).tolist(), np.frombuffer(other, np.uint32).tolist())
                if n:
                    (end if place % 2 else start)[i] = np.frombuffer(reach, np.int64)[n - 1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(start), pa.array(end), batch.column("removed"), batch.column("first")], names=["id", *SPAN])

    return pairs.select("id", *SPAN, "place", "near", "other_near", "reach").mapInArrow(grow, f"id long, start long, end long, removed boolean, first {ORIGIN}")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold repeated passages, with the passages."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
