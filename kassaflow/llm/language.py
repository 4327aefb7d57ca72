"""The language of a text, from how the ranks of its most frequent letter groups differ from those of known languages.

A profile ranks the one to three letter groups of a language's texts by
frequency; a word's start and end count as letters.  The same is done for the
text, and for each of its ``TOP`` most frequent groups the distance tells how far
it is out of place in the profile, ``TOP`` if it isn't there.  The language with
the least sum wins.  Groups that are equally frequent share the first of their
ranks, so short texts don't depend on how ties are broken.

Texts without a letter, null and empty ones among them, have the language
``und`` and score 0.  So has every text if no language is known.  Texts are read
whole.  Rows are judged by themselves.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kassaflow.llm.words import mix, text_slices

TOP = 400
#: Texts that a language's profile is made of at most, the first by hash of their id, and characters read of each.
SAMPLE, SAMPLE_CHARS = 1_000, 20_000
#: Tasks among which the rows of one language are dealt to find that sample.
PARTS = 256
UNKNOWN = "und"
HASH_BITS = 44
_FOLDED: list[np.ndarray] = []


class Profiles(NamedTuple):
    """Languages, the letter groups of all of them in order, and the rank of each group in each language."""

    languages: list[str]
    groups: np.ndarray
    ranks: np.ndarray


def _folded() -> np.ndarray:
    """For every character its lower-case letter, or 0; marks count as letters.  Made once a process."""
    if not _FOLDED:
        table = np.zeros(0x110000, np.uint32)
        for c in range(0x32000):
            if unicodedata.category(chr(c))[0] in "LM":
                table[c] = ord(chr(c).lower()[0])
        _FOLDED.append(table)
    return _FOLDED[0]


def letter_groups(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and rank of the groups that are among the ``TOP`` most frequent of their text, by text."""
    points = np.frombuffer(b"\n".join([*texts, b""]).decode().encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(points == 10)[np.cumsum([t.count(b"\n") + 1 for t in texts]) - 1]
    letters = np.concatenate([[0], _folded()[points]]).astype(np.uint64)
    of = np.searchsorted(ends, np.arange(-1, len(points))).astype(np.uint64)
    some = np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))  # one gap between words
    letters, of = letters[some], of[some]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    word = b > 0
    a, b, c, of = a[word], b[word], c[word], of[1:-1][word]
    step = np.uint64(1 << 21)
    # a letter gives itself, itself with what follows, and with both neighbours; a word's first letter also gives its start
    keys = [b, (b * step + c) | np.uint64(1 << 62), (a * step + b) * step + c + np.uint64(1 << 63), b[a == 0] | np.uint64(1 << 62)]
    texts_of = [of, of, of, of[a == 0]]
    held = np.sort(np.concatenate([(t << np.uint64(HASH_BITS)) | (mix(k) >> np.uint64(64 - HASH_BITS)) for t, k in zip(texts_of, keys, strict=True)]))
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1])[: len(held)])
    count, key = np.diff(np.append(first, len(held))), held[first]
    of = (key >> np.uint64(HASH_BITS)).astype(np.int64)
    order = np.lexsort((-count, of))
    of, key, count = of[order], key[order], count[order]
    at = np.arange(len(of))
    begins = np.searchsorted(of, of)
    rank = np.maximum.accumulate(np.where(np.append(True, (count[1:] != count[:-1]) | (of[1:] != of[:-1]))[: len(of)], at, 0)) - begins
    top = rank < TOP
    return of[top], key[top] & np.uint64((1 << HASH_BITS) - 1), rank[top]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of the languages that ``docs`` name; rows without one are left out."""
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("language"), F.col(id_col).alias("id"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"))
    some = docs.select("language", "id", F.xxhash64("id").alias("place"), F.pmod(F.hash("id"), F.lit(PARTS)).alias("part"))
    for key in (("language", "part"), ("language",)):  # a language may hold most rows
        nth = F.row_number().over(Window.partitionBy(*key).orderBy("place", "id"))
        some = some.withColumn("nth", nth).where(F.col("nth") <= SAMPLE)
    some = some.select("language", "id").distinct()

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        _, key, ranks = letter_groups(["\n".join(rows["text"].sort_values()).encode()])
        return pd.DataFrame({"language": rows["language"].iloc[0], "key": key.astype(np.int64), "rank": ranks})

    found = docs.join(F.broadcast(some), ["language", "id"]).groupBy("language").applyInPandas(rank, "language string, key long, rank long").toPandas()
    languages = sorted(found["language"].unique())
    groups = np.unique(found["key"].to_numpy(np.int64)).astype(np.uint64)
    ranks = np.full((len(groups), len(languages)), TOP, np.int32)
    ranks[np.searchsorted(groups, found["key"].to_numpy().astype(np.uint64)), np.searchsorted(languages, found["language"])] = found["rank"]
    return Profiles(languages, groups, ranks)


def distances(texts: list[bytes], profiles: Profiles) -> np.ndarray:
    """How far each text (rows) is from each language, from 0 to 1; not a number for texts without a letter."""
    of, key, rank = letter_groups(texts)
    at = np.minimum(np.searchsorted(profiles.groups, key), len(profiles.groups) - 1)
    known = profiles.groups[at] == key
    total, n = np.zeros((len(texts), len(profiles.languages))), np.bincount(of, minlength=len(texts))
    for j in range(len(profiles.languages)):
        theirs = profiles.ranks[at, j]
        out = np.where(known & (theirs < TOP), np.abs(theirs - rank), TOP)
        total[:, j] = np.bincount(of, out, len(texts))
    with np.errstate(invalid="ignore"):
        return total / (n * TOP)[:, None]


def detect(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language`` and ``language_score``, 1 less the distance; columns of these names are replaced."""
    columns = [c for c in docs.columns if c.lower() not in ("language", "language_score")]
    docs = docs.select(*columns)
    schema = StructType([*docs.schema.fields, StructField("language", StringType()), StructField("language_score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_slices(batch, text_col):
                names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if profiles.languages:
                    far = distances(texts, profiles)
                    told = ~np.isnan(far[:, 0])
                    best = np.where(told, np.nan_to_num(far).argmin(1), -1)
                    score = np.where(told, 1 - np.nan_to_num(far).min(1), 0.0)
                    names = [profiles.languages[i] if i >= 0 else UNKNOWN for i in best]
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score)], names=[*columns, "language", "language_score"])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the profiles are made without a quarter of the ids, which are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn(docs.where(~held_out))
    return detect(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
