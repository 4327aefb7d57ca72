"""Byte-pair encoding and decoding of a corpus through a table of its distinct words.

Texts are split at spaces and line ends and packed in chunks: the distinct
words of some ten thousand documents, and each document as positions in that
list.  Spark then gathers the distinct words of the whole corpus, dealt into
slices by hash, and encodes each of them once.  Back at the chunks, the ids fall into place by position, and
a join with the tokenizer's table of pieces, small enough to be at hand in every
task, decodes them.

Only a chunk's distinct words travel, packed by slice, so a frequent word costs a
few bytes a chunk and not some an occurrence.  Null and empty texts have no ids.  Repeated rows are
encoded like others; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import json
import os
import pickle
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, pre_tokenizers

from kassaflow.llm.memory import give_back, thrifty

#: Characters of text in a chunk (a longer text is a chunk of its own).
CHUNK_CHARS = 12_000_000
#: Slices of the table of distinct words, and encoded words of one slice that are held at once.
SLICES, MOST_HELD = 256, 2_000_000
#: Texts of a chunk that are put together at once.
ROWS = 500


class WordEncoder:
    """Encodes what stands between two spaces as a tokenizer file's model does within a text."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        self.word = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self.parts.split(text) if self.parts else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for word in self.word.findall(self.tokenizer.normalizer.normalize_str(part)):
                    ids += [t.id for piece, _ in self.to_bytes.pre_tokenize_str(word) for t in self.tokenizer.model.tokenize(piece)]
        return ids


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes in order of weight, which compress well."""
    return _squeeze(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(_loosen(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel()


def _squeeze(data: bytes) -> bytes:
    return struct.pack("<Q", len(data)) + pa.compress(data, "zstd", asbytes=True)


def _loosen(data: bytes) -> bytes:
    return pa.decompress(data[8:], struct.unpack_from("<Q", data)[0], "zstd", asbytes=True)


def _chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(chunk, data): ids of its documents, their word counts, the packed positions, and its distinct words by slice.

    The data is one value, so that both uses of a chunk read the same shuffle.
    """

    def pack(number: int, ids: list, counts: list[int], codes: list[int], seen: dict[str, int]) -> pd.DataFrame:
        slices = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % SLICES for w in seen], np.uint8)
        words: list[list[str]] = [[] for _ in range(SLICES)]
        for word, part in zip(seen, slices.tolist(), strict=True):
            words[part].append(word)
        data = ids, counts, _pack(codes), slices, [_squeeze("\n".join(w).encode()) if w else None for w in words]
        return pd.DataFrame({"chunk": [TaskContext.get().partitionId() << 32 | number], "data": [pickle.dumps(data)]})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, counts, codes, seen, held = 0, [], [], [], {}, 0
        for batch in batches:
            for key, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"], strict=True):
                words = text.replace("\n", " ").split(" ") if text else []
                ids.append(key)
                counts.append(len(words))
                codes += [seen.setdefault(w, len(seen)) for w in words]
                held += len(text or "") + 50
                if held >= CHUNK_CHARS:
                    yield pack(number, ids, counts, codes, seen)
                    number, ids, counts, codes, seen, held = number + 1, [], [], [], {}, 0
        if ids:
            yield pack(number, ids, counts, codes, seen)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(thrifty(split), "chunk long, data binary")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, decoded) per document; ``ids`` holds little-endian unsigned 32-bit integers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    chunks = _chunks(docs, id_col, text_col).repartition("chunk")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["data"], strict=True):
                words = [(chunk, i, w) for i, w in enumerate(pickle.loads(data)[4]) if w]
                yield pd.DataFrame(words, columns=["of", "slice", "words"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, last, known = WordEncoder(definition), None, {}
        for batch in batches:  # sorted, so the rows of a slice follow each other
            lengths, ids = [], []
            for part, words in zip(batch["slice"], batch["words"], strict=True):
                if part != last or len(known) > MOST_HELD:
                    last, known = part, {}
                found = []
                for word in _loosen(words).decode().split("\n"):
                    if word not in known:
                        known[word] = encoder.encode(word)
                    found.append(known[word])
                lengths.append(_pack([len(f) for f in found]))
                ids.append(_pack([i for f in found for i in f]))
            yield pd.DataFrame({"of": batch["of"], "slice": batch["slice"], "lengths": lengths, "ids": ids})

    used = chunks.mapInPandas(thrifty(deal), "of long, slice int, words binary")
    words = used.repartition("slice").sortWithinPartitions("slice").mapInPandas(thrifty(encode), "of long, slice int, lengths binary, ids binary")

    key_kind = to_arrow_type(docs.schema[id_col].dataType)

    def place(chunk: pa.Table, table: pa.Table) -> pa.Table:
        give_back()  # what the chunk before needed
        ids, counts, codes, slices, _ = pickle.loads(chunk["data"][0].as_py())
        codes, empty, table = _unpack(codes), np.zeros(0, "<u4"), table.sort_by("slice")
        order = np.argsort(slices, kind="stable")
        lengths = np.concatenate([empty, *map(_unpack, table["lengths"].to_pylist())]).astype(np.int64)
        flat = np.concatenate([empty, *map(_unpack, table["ids"].to_pylist())])
        named = [pieces[i] for i in flat.tolist()]
        ends = np.cumsum(lengths)
        decoded = np.empty(len(order), object)
        decoded[order] = [" ".join(named[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
        starts = np.empty(len(order), np.int64)
        starts[order], lengths[order] = ends - lengths, lengths.copy()
        del named
        done, out, at = [], [], 0

        def finish() -> None:
            columns = [[row[i] for row in out] for i in range(4)]
            kinds = (key_kind, pa.int64(), pa.binary(), pa.string())
            done.append(pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=[id_col, "n_tokens", "ids", "decoded"]))
            out.clear()

        for key, n in zip(ids, counts, strict=True):
            if len(out) == ROWS:  # so that few texts are held twice
                finish()
            mine = codes[at : at + n]
            size = lengths[mine]
            before = np.cumsum(size) - size
            place = np.repeat(starts[mine] - before, size) + np.arange(size.sum())
            out.append((key, int(size.sum()), flat[place].tobytes(), " ".join(decoded[mine[size > 0]])))
            at += n
        finish()
        return pa.concat_tables(done)

    kind = docs.schema[id_col].dataType.simpleString()
    return chunks.groupBy("chunk").cogroup(words.groupBy("of")).applyInArrow(
        place, f"`{id_col}` {kind}, n_tokens long, ids binary, decoded string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
