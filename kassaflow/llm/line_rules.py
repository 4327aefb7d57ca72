"""Quality rules that clean lines first and judge the document by what is left.

Built from DataFrame functions only.  A line is removed when it is navigation
(short items between bars), boilerplate (notices of sites), littered with
symbols, shouted, or prose that stops without end punctuation.  A document is
rejected when its base figures fail (fewer than 50 words, or over half of its
words inside three-word runs that occur again), or when removed lines hold more
than ``most_lost`` of its characters.

Null, empty and blank texts have no words and are rejected.  Rows are judged one
by one, so repeated rows and repeated ids give equal rows; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that parts words, as a class for regular expressions and as characters.
BLANK, BLANKS = r"[\x20\x09-\x0D]", " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of site notices; a line that holds one is boilerplate.
NOTICES = ("lorem ipsum", "javascript", "cookie", "all rights reserved", "privacy policy", "terms of use",
           "terms of service", "sign up", "log in", "subscribe to", "click here", "read more", "powered by")
END_MARKS = r"[.!?…:;。！？][\"'”’»)\]]*$"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _bad_line(line: Column, any_symbol: Column, any_notice: Column) -> Column:
    """Whether a trimmed line fails a rule; the flags tell if the document can fail the costly ones at all."""
    size = F.length(line)
    symbols = size - F.length(_without(line, SYMBOLS))
    bars = size - F.length(_without(line, "|"))
    littered = any_symbol & (symbols * 12 > size)
    navigation = any_symbol & (bars > 0) & (bars * 4 > size - F.length(_without(line, " ")) + 1)
    several = F.get(F.split(line, " ", 5), F.lit(4)).isNotNull()
    cut_off = ~F.substring(line, -4, 4).rlike(END_MARKS) & several
    shouted = (F.substring(line, 1, 12) == F.upper(F.substring(line, 1, 12))) & (line == F.upper(line)) & (line != F.lower(line)) & several
    return littered | navigation | cut_off | shouted | any_notice & _notice(line)


def _notice(text: Column) -> Column:
    found = F.lit(False)
    for phrase in NOTICES:
        found = found | F.lower(text).contains(phrase)
    return found


def judge_lines(docs: DataFrame, text_col: str = "text", most_lost: float = 0.5) -> DataFrame:
    """``docs`` with word and line figures, ``clean_text`` and the verdict ``kept``."""
    taken = {c.lower() for c in docs.columns}
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words", "base_failed", "kept",
             "clean_text", "_words", "_lines", "_runs", "_again", "_good", "_notice"]
    docs = docs.drop(*[n for n in names if n in taken and n != text_col.lower()])
    out = docs.withColumns({
        "_words": F.filter(F.split(text, BLANK + "+"), lambda w: w != ""),
        "_lines": F.filter(F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("raw"), F.trim(F.translate(x, BLANKS, "      ")).alias("line"))), lambda x: x["line"] != ""),
        "word_chars": F.length(_without(text, BLANKS)).cast("long"),
        "_notice": _notice(text),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
    })
    words = F.col("_words")
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct(F.transform("_lines", lambda x: x["raw"])))).cast("long"),
        "_runs": F.sort_array(F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))),
        "_good": F.filter(F.transform("_lines", lambda x: x["line"]), lambda x: ~_bad_line(x, F.col("n_symbols") > 0, F.col("_notice"))),
    }).drop("_words")
    runs = F.col("_runs")
    out = out.withColumn("_again", F.sort_array(F.transform(F.filter(
        runs, lambda x, i: x["h"].eqNullSafe(F.get(runs, i - 1)["h"]) | x["h"].eqNullSafe(F.get(runs, i + 1)["h"])), lambda x: x["i"]))).drop("_runs")
    again = F.col("_again")
    covered = F.transform(again, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(again, i + 1), x + 3) - x))
    out = out.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)).drop("_again")
    out = out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    out = out.withColumn("clean_text", F.array_join("_good", "\n"))
    left = F.length(_without(F.col("clean_text"), BLANKS))
    return out.withColumn("kept", ~F.col("base_failed") & (left >= (1 - most_lost) * F.col("word_chars"))).drop("_good", "_lines", "_notice")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and repetition figures of every document and whether it is kept."""
    return judge_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
