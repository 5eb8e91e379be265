"""Quality rules for documents, applied to their lines first.

Every line is held against punctuation, navigation and boilerplate rules. Lines that break one are
removed, and a document that loses too much of its text that way is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import SPACE, documents, let

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
SYMBOLS = "#*$%&|<>"

#: A line of prose ends a sentence or a clause, or at least holds one mark inside.
PUNCTUATION = r"""[.!?…。！？:;,]"""
#: The marks of all other scripts, less signs that also stand in menus, codes and links; and letters of
#: Thai and Lao, which write sentences without marks. Only lines without a common mark are held against it.
OTHER_PUNCTUATION = r"""[\p{Po}\u0E00-\u0EFF&&[^#%&*@/\\'"·•]]"""
#: Menus and breadcrumbs: short entries between separators.
NAVIGATION = r"(?:[|»›•·][^|»›•·]*){2}|(?i)^\s*(?:home|menu|skip to (?:main )?content|next|previous|back to top)\s*$"
#: Phrases of site furniture.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)"
    r"|(?:we|site) uses? cookies|enable javascript|javascript is (?:disabled|required)|click here to"
    r"|subscribe to our|sign up for our|log in to|lorem ipsum)\b"
)


def line_failure(line: Column) -> Column:
    """The first rule that a line breaks: punctuation, navigation or boilerplate; null if none."""
    return (
        F.when(~line.rlike(PUNCTUATION) & ~line.rlike(OTHER_PUNCTUATION), "punctuation")
        .when(line.rlike(NAVIGATION), "navigation")
        .when(line.rlike(BOILERPLATE), "boilerplate")
    )


def clean_lines(text: Column) -> Column:
    """Struct of a text's `clean_text`, the lines that keep the rules, and `lost_percent`.

    `lost_percent` is the share of non-space characters in removed lines (0 for a text without any).
    Lines without a word are kept and count nothing. A null text is an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(r"[^\x20\x09-\x0D]") | line_failure(line).isNull()), "\n")
    before = _visible(text)
    return let(kept, lambda clean: F.struct(
        clean.alias("clean_text"),
        F.coalesce(100 * (before - _visible(clean)) / F.nullif(before, F.lit(0)), F.lit(0.0)).alias("lost_percent"),
    ))


def text_counts(text: Column) -> Column:
    """Struct of counts over a text's words (runs of characters other than ASCII space).

    `n_words`, `word_chars`; `n_symbols`, characters of `SYMBOLS`; `n_dup_lines`, lines with a word
    that equal an earlier line; `n_repeat_words`, words inside runs of three that occur twice or more.
    A null text has none of them.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.array_remove(F.split(text, f"{SPACE}+"), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        _visible(text).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(words).cast("long").alias("n_repeat_words"),
    ))


def _visible(text: Column) -> Column:
    return F.length(F.translate(text, " \t\n\x0b\f\r", ""))


def _repeated(words: Column) -> Column:
    """Number of words in three-word runs that occur more than once.

    Sorting the runs by hash puts equal ones side by side. Each repeated run then adds the words that
    the next repeated run does not cover.
    """
    runs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")
        ),
    )

    def starts(ordered: Column) -> Column:
        again = lambda x, i: F.coalesce(x["run"] == F.get(ordered, i - 1)["run"], F.lit(False)) | F.coalesce(
            x["run"] == F.get(ordered, i + 1)["run"], F.lit(False)
        )
        return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["at"]))

    covered = lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, x: total + x,
    )
    return let(let(F.sort_array(runs), starts), covered)


def rate_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `counts`, `lines` (clean text and loss), `base_failed` and `kept`; same-named columns are replaced.

    `base_failed`: fewer than `MIN_WORDS` words, or too many of them in repeated runs. `kept`: neither
    that, nor more than `MAX_LOST_PERCENT` of the text lost with failing lines.
    """
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (
        docs.withColumns({"counts": text_counts(F.col(text)), "lines": clean_lines(F.col(text))})
        .withColumn("base_failed", (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lines.lost_percent") <= MAX_LOST_PERCENT))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    rated = rate_documents(documents(spark, data_dir).select("doc_id", "text"))
    return rated.select("doc_id", "counts.*", "base_failed", "kept", F.col("lines.lost_percent").alias("lost_percent"))
