"""Credentials in texts: fixed patterns, and formats learned from the credentials that the patterns label.

The patterns find assigned values, cloud access keys and long hexadecimal keys.
A bounded sample of their matches, and of long tokens that are plainly made of
words and numbers, trains one automaton per kind (see ``automata``).  Unlabelled
credentials are not among the latter, so a format stays suspicious however common it is.  Every other token that could be a
credential is then scored; it is reported as ``format`` when its format is far
likelier among credentials than among ordinary tokens, and about as likely as
the labelled credentials themselves.

Positions are code points, ends exclusive.  Null and empty texts have no spans;
each row is scanned by itself, so repeated rows give equal rows.  Columns of the
input other than the named ones are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.automata import Automaton
from kassaflow.llm.memory import thrifty
from kassaflow.sinks.stage import stage

KINDS = ("assign", "access", "hex", "format")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What may be a credential without a label: long tokens with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: What the parts of ordinary tokens look like: words, numbers, or words with a number behind them.
PLAIN_PART = re.compile(r"(?:[A-Z]*|[a-z]*|(?:[A-Z]?[a-z]{2,}+)+)[0-9]*")
#: Labelled strings of a kind, and ordinary tokens, that an automaton is fitted on at most.
SAMPLE = 1000
LEAST_LABELLED = 20
LEAST_ODDS = 12.0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern matches, in order."""
    lower = text.lower()
    found = []
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text in batch["text"]:
            if not text:
                continue
            spans = base_spans(text)
            for start, kind, end in spans:
                part = text[start:end]
                out.append((KINDS[kind], ASSIGN.match(part)[1] if kind == 0 else part))
            out += [("ordinary", text[a:b]) for a, b in _others(CANDIDATE, text, spans) if is_plain(text[a:b])]
        yield pd.DataFrame(out, columns=["kind", "value"])


def is_plain(token: str) -> bool:
    """Whether a token is made of words and numbers, which random keys are not."""
    return all(PLAIN_PART.fullmatch(part) for part in re.split("[+/_=-]+", token))


def _others(pattern: re.Pattern, text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Matches that touch none of the spans."""
    return [m.span() for m in pattern.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in spans)]


def fit_formats(examples: dict[str, list[str]]) -> dict[str, tuple[Automaton, float]]:
    """Per kind, the automaton and the mean log-likelihood a character that all but 2 % of its examples reach."""
    formats = {}
    for kind, values in examples.items():
        if len(values) >= (LEAST_LABELLED if kind != "ordinary" else 1):
            learnt = Automaton(values)
            rates = sorted(learnt.log_likelihood(v) / len(v) for v in values)
            formats[kind] = learnt, rates[len(rates) // 50]
    return formats


def learn_formats(docs: DataFrame, text_col: str = "text") -> dict[str, tuple[Automaton, float]]:
    """Formats of the labelled credentials of ``docs``, each from at most ``SAMPLE`` of them in hash order."""
    found = stage(docs.select(F.col(text_col).alias("text")).mapInPandas(thrifty(_labelled), "kind string, value string").distinct(), "labelled")
    return fit_formats({
        kind: [r.value for r in found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()]
        for kind in (*KINDS[:3], "ordinary")})


def format_spans(text: str, base: list[tuple[int, int, int]], formats: dict[str, tuple[Automaton, float]]) -> list[tuple[int, int, int]]:
    """Spans of the tokens whose format is that of a credential."""
    ordinary = formats.get("ordinary", (None, 0.0))[0]
    found = []
    for a, b in _others(CANDIDATE, text, base):
        token = text[a:b]
        usual = ordinary.log_likelihood(token) if ordinary else -3.0 * len(token)
        for kind in KINDS[:3]:
            if kind in formats:
                learnt, least = formats[kind]
                score = learnt.log_likelihood(token)
                if score - usual >= LEAST_ODDS and score >= (least - len(token) ** -0.5) * len(token):
                    found.append((a, 3, b))
                    break
    return found


def find_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), masked: bool = False) -> DataFrame:
    """Columns ``keep`` with ``secrets``, an array of (kind, start, end); with ``masked``, also the text with each one replaced."""
    formats = learn_formats(docs, text_col)
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema += ", secrets array<struct<kind:string,start:bigint,end:bigint>>" + ", masked string" * masked

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("_text")
            spans, clean = [], []
            for text in texts:
                base = base_spans(text or "")
                found = sorted(base + format_spans(text or "", base, formats))
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
                if masked:
                    clean.append(mask(text, found))
            yield batch.assign(secrets=spans, **({"masked": clean} if masked else {}))

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInPandas(thrifty(scan), schema)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced, and ``n_chars`` counted anew where there is such a column."""
    others = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"}  # names that clash with none inside
    rows = docs.select("text", *[F.col(c).alias(name) for c, name in others.items()])
    clean = find_secrets(rows, "text", tuple(others.values()), masked=True)
    columns = {c: F.col(others[c]) if c != "text" else F.col("masked") for c in docs.columns}
    if "n_chars" in others:
        counted = F.when(F.size("secrets") > 0, F.length("masked")).otherwise(columns["n_chars"])
        columns["n_chars"] = counted.cast(docs.schema["n_chars"].dataType)
    return clean.select(*[value.alias(c) for c, value in columns.items()])


def mask(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``[secret]``."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts a kind, the spans, and a digest of the pattern matches."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    texts = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(texts(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        texts(F.col("secrets")).alias("spans"))
