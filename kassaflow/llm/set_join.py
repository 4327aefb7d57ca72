"""Links texts that share most of their word shingles, and gives each its connected component.

The join is exact.  Two sets as alike as asked share one of their rarest few
shingles (the prefix), in any order that all sets agree on; a count of all
shingles in a table of fixed size gives that order.

1. Texts with equal sets are one node.
2. Of the nodes that share a prefix shingle, each is compared with one leader.
   This joins most copies without forming their pairs.
3. What is left is a matter between components.  Nodes are dealt into groups of
   similar ones, and a matrix tells which groups hold which prefix shingle.  A
   node opens a group only if it can share enough with one of another component
   there, judged by how many shingles each has in ``CELLS`` parts of the hash
   space, and with the union of the group's shingles.  Then their texts are
   fetched, and it is compared with each member.

Null, empty and blank texts have no shingles and are linked with nothing.  Rows
that repeat an id are judged by their own texts, and a row without an id has
no component and takes no part.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.components import connected
from kassaflow.llm.memory import thrifty
from kassaflow.llm.sorted_runs import shared_runs
from kassaflow.llm.words import hash_texts, overlap, shingle_set, shingles, text_slices
from kassaflow.sinks.stage import stage

#: Slots of the table that counts shingles, and the rows it travels in.
SLOT_BITS, PARTS = 22, 256
SLOTS_HELD = (1 << SLOT_BITS) // PARTS
#: Members of a group, and queries that one task compares with it.
GROUP, QUERIES = 64, 512
CELLS = 256
#: Ids that are sent to every executor, of 8 bytes each.
MOST_IDS = 2_000_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of every text of a batch."""
    for _, _, texts in text_slices(batch, "text"):
        words, _, _, bounds = hash_texts(texts)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingles(words[a:b], size))


def shingle_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """A rank from 0 to 255 per slot, by how many shingles of all texts fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            held = []
            for s in _sets(batch, size):
                held.append((s >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
            if held:
                total += np.bincount(np.concatenate(held), minlength=len(total)).astype(np.uint32)
        if total.any():
            rows = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(total, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(rows, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, np.zeros(0)

        def ranks() -> pa.RecordBatch:
            rank = np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([rank.tobytes()], pa.binary())], names=["part", "ranks"])

        for batch in batches:  # sorted, so one part is held at a time, however many tasks counted
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                if part != at:
                    if at is not None:
                        yield ranks()
                    at, total = part, np.zeros(SLOTS_HELD)
                total += np.frombuffer(pa.decompress(counts, SLOTS_HELD * 4, "zstd", asbytes=True), np.uint32)
        if at is not None:
            yield ranks()

    counts = docs.select("text").mapInArrow(thrifty(count), "part int, counts binary").repartition("part").sortWithinPartitions("part")
    held = {r.part: r.ranks for r in counts.mapInArrow(thrifty(add), "part int, ranks binary").collect()}  # 4 MB, whatever the input
    return np.frombuffer(b"".join(held.get(i, bytes(SLOTS_HELD)) for i in range(PARTS)), np.uint8)


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, mark, n, digest, prefix, cells): size and digest of each text's set, its rarest shingles, and their number by part."""
    ranks = shingle_ranks(docs, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest, prefix, cells = [], [], [], []
            for s in _sets(batch, size):
                n.append(len(s))
                digest.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                ordered = (ranks[s >> np.uint64(64 - SLOT_BITS)].astype(np.uint64) << np.uint64(56)) | (s & np.uint64((1 << 56) - 1))
                keep = len(s) + percent * len(s) // -100 + 1 if len(s) else 0
                prefix.append((np.partition(ordered, keep - 1)[:keep] if keep else ordered).view(np.int64))
                held = np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=CELLS)
                cells.append((held if held.max() < 255 else np.full(CELLS, 255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(cells, pa.binary())], names=["id", "mark", "n", "digest", "prefix", "cells"])

    return docs.mapInArrow(thrifty(run), "id long, mark long, n long, digest binary, prefix array<long>, cells binary")


def _shared(rare: DataFrame) -> DataFrame:
    """(t, id, n, leader, m) for the shingles ``t`` that several nodes hold; the leader is the one with most copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (t, key, n), (_, leader, m) in shared_runs(batches, ["t", "id", "n"]):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (t, key, n, leader, m)], names=["t", "id", "n", "leader", "m"])

    rows = rare.repartition("t").sortWithinPartitions("t", F.desc("copies"), "id")
    return rows.select("t", "id", "n").mapInArrow(thrifty(run), "t long, id long, n long, leader long, m long")


def _dealt(members: DataFrame, queries: DataFrame, values: DataFrame) -> DataFrame:
    """Members (role 0) and queries (role 1) of each group in order, with their ``values`` by id; many queries are parted."""
    share = queries.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("parts"))
    asked = queries.join(share, "g").select("g", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(1).alias("role"), "id", "label")
    held = members.join(share, "g").select("g", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"), "id", "label")
    return held.union(asked).join(values, "id").repartition("g", "part").sortWithinPartitions("g", "part", "role")


def could_link(cells: DataFrame, members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """The queries (g, id, label) that may share enough with a member of another label, by (id, cells)."""
    rows = _dealt(members, queries, cells).select("g", "part", "role", "id", "label", "cells")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, labels, held, matrix = None, [], [], None
        for batch in batches:
            keep = []
            for g, part, role, label, own in zip(*(batch.column(c).to_pylist() for c in ("g", "part", "role", "label", "cells")), strict=True):
                if (g, part) != at:
                    at, labels, held, matrix = (g, part), [], [], None
                own = np.frombuffer(own, np.uint8)
                if role == 0:
                    labels.append(label)
                    held.append(own)
                    keep.append(False)
                    continue
                if matrix is None:
                    matrix, names = np.stack(held), np.array(labels)
                    sizes = matrix.sum(1, dtype=np.int64)
                n, most = int(own.sum(dtype=np.int64)), np.minimum(matrix, own).sum(1, dtype=np.int64)
                fits = (100 * most >= percent * (n + sizes - most)) | (matrix[:, 0] == 255) | (own[0] == 255)
                keep.append(bool((fits & (names != label)).any()))
            yield batch.select(["g", "id", "label"]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(thrifty(run), "g long, id long, label long")


def open_groups(texts: DataFrame, members: DataFrame, queries: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between queries (g, id, label) and members (g, id, label) of the same group with other labels."""
    members = members.join(queries.select("g").distinct(), "g", "left_semi")
    ids = stage(members.select("id").union(queries.select("id")).distinct(), "ids")
    few = ids.limit(MOST_IDS + 1).count() <= MOST_IDS  # then the other texts need not move
    texts = texts.join(F.broadcast(ids) if few else ids, "id", "left_semi")
    rows = _dealt(members, queries, texts).select("g", "part", "role", "id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group, union = None, [], None
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("g", "part", "role", "id", "label")]
            for g, part, role, key, label, text in zip(*columns, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                if (g, part) != at:
                    at, group, union = (g, part), [], None
                s = shingle_set(text or b"", size)
                if role == 0:
                    group.append((key, label, s))
                    continue
                if union is None:
                    union = group[0][2] if len(group) == 1 else np.unique(np.concatenate([m[2] for m in group]))
                if 100 * overlap(s, union) < percent * len(s):
                    continue
                linked = {label}
                for other, theirs, t in group:
                    if theirs not in linked and min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)):
                        both = overlap(s, t)
                        if 100 * both >= percent * (len(s) + len(t) - both):
                            found.append((key, other))
                            linked.add(theirs)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rows.mapInArrow(thrifty(run), "a long, b long")


def link_texts(docs: DataFrame, size: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, text_mark) per row, the last a hash of the text; texts link when they share ``percent`` of their shingles of ``size`` words."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    found = prefixes(docs, size, percent)
    sets = stage(found.select("id", "mark", "n", "digest"), "sets")
    nodes = stage(found.where("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("cells").alias("cells")), "nodes")
    postings = stage(_shared(nodes.select(F.explode("prefix").alias("t"), "id", "n", "copies")), "postings")

    near = postings.where(f"id != leader and 100 * least(n, m) >= {percent} * greatest(n, m)").select("id", "leader").distinct()
    near = near.select(F.col("leader").alias("g"), "id", F.col("id").alias("label"))
    lead = near.select("g", F.col("g").alias("id"), F.col("g").alias("label")).distinct()
    near = stage(could_link(nodes.select("id", "cells"), lead, near, percent), "near")
    texts = docs.drop("mark")
    links = stage(open_groups(texts, lead, near, size, percent), "links")
    joined = stage(connected(links), "joined")

    labels = postings.select("id", "n", "t", "leader").join(joined.withColumnRenamed("node", "id"), "id", "left")
    labels = labels.withColumn("label", F.coalesce("component", "id"))
    open_t = labels.groupBy("t").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l != h").select("t")
    left = stage(labels.join(open_t, "t", "left_semi"), "left")
    # similar nodes: those of a component, and single ones that share a leader
    home = left.groupBy("id", "label").agg(F.coalesce(F.min("component"), F.min("leader")).alias("home"))
    blocks = home.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("blocks"))
    home = stage(home.join(blocks, "home").select("id", "label", F.xxhash64("home", F.pmod(F.xxhash64("id"), "blocks")).alias("g")), "home")
    kinds = home.groupBy("g").agg(F.min("label").alias("l"), F.max("label").alias("h"))
    matrix = left.select("t", "id", "n").join(home.select("id", "g"), "id").groupBy("t", "g").agg(
        F.min("n").alias("least"), F.max("n").alias("most")).join(kinds, "g")
    ask = left.select("t", "id", "n", "label").join(home.select("id", F.col("g").alias("own")), "id")
    ask = ask.join(matrix, "t").where("own <= g and not (l = label and h = label)")
    ask = ask.where(f"100 * most >= {percent} * n and {percent} * least <= 100 * n").select("g", "id", "label").distinct()
    members, cells = home.select("g", "id", "label"), nodes.select("id", "cells")
    ask = stage(could_link(cells, members, ask, percent), "asked")
    more = open_groups(texts, members, ask, size, percent)

    parts = connected(links.union(more)).withColumnRenamed("node", "first")
    named = nodes.select("digest", F.col("id").alias("first")).join(parts, "first", "left")
    return sets.select("id", "mark", "n", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"), F.col("mark").alias("text_mark"))


def without_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest ``doc_id``, and of each repeated row."""
    columns = docs.columns
    copies = link_texts(docs, size, percent).where("doc_id != component_id").select("doc_id", "text_mark").distinct()
    docs = docs.withColumn("text_mark", F.xxhash64("text"))
    return docs.join(copies, ["doc_id", "text_mark"], "left_anti").dropDuplicates(["doc_id", "text_mark"]).select(*columns)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document among those that share 85 % of their four-word shingles."""
    return link_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85).drop("text_mark")
