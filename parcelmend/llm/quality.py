"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

Clean prose can sit on a page beside menus and banners, so the rules look at lines first. A
document is rejected only if it loses too large a share of its words, or if the text as a
whole is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm.common import SPACE_RUN, let, lines, packed, unpacked, words

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
# What a line holds besides its marks: letters, digits and white space.
PLAIN_RUN = r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+"
SEPARATORS = "|•·"
# These separate items too, unless they pair up as quotation marks.
QUOTES = ("«»", "‹›")
# Items of a menu have at most so many characters on average.
ITEM_CHARS = 30

# So many short lines in a row without an end mark are a menu with an entry per line.
MENU_LINES = 5
MENU_ENTRY = r"^(?=.*\p{L})[^\n]{1,%d}(?<![.!?:;,…\)\"'»\x20\r])[\x20\r]*$" % ITEM_CHARS

# Phrases of site furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "terms of service",
    "subscribe to our newsletter",
    "click here to",
    "lorem ipsum",
)


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a run of eight words that the text holds twice or more.

    Runs are compared by 64-bit hashes, built by joining neighbours three times: words to pairs,
    pairs to fours, fours to eights. (Runs cut short by the end of the text differ from all
    others in length, so they never repeat.) Sorting the hashes beside their positions finds
    the repeated ones in n log n steps, so a very long text stays affordable.
    """
    def joined(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(pairs, lambda p: F.transform(p, lambda x, k: F.when(
            F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)), x["i"])))
        starts = F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, s: F.struct((s + WINDOW).alias("end"),
                                  (a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n")),
            lambda a: a["n"])

    # Each list is bound once: inside a lambda, the expression behind it would run for every word.
    twos = let(word_list, lambda w: joined(w, 1))
    runs = let(let(twos, lambda h: joined(h, 2)), lambda h: joined(h, 4))
    return F.coalesce(let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h),
                                                 covered(h))), F.lit(0)).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is no prose: dense with marks, a menu, or a stock phrase.

    Prose has about one punctuation mark in thirty characters. A line fails with more than one
    in eight (and more than three), with three or more separators between short items, or when
    phrases of site furniture make up a third of it. Blank lines pass.
    """
    def noisy(marks: Column) -> Column:
        def count(characters: str) -> Column:
            return F.length(marks) - F.length(F.translate(marks, characters, ""))

        separators = sum((F.greatest(count(q[1]) - count(q[0]), F.lit(0)) for q in QUOTES), count(SEPARATORS))
        menu = (separators >= 3) & (F.length(line) <= ITEM_CHARS * (separators + 1))
        return ((F.length(marks) * 8 > F.length(line)) & (F.length(marks) > 3)) | menu

    phrases = "(?i)" + "|".join(BOILERPLATE)
    stock = line.rlike(phrases) & (3 * F.length(F.regexp_replace(line, phrases, "")) <= 2 * F.length(line))
    return let(F.regexp_replace(line, PLAIN_RUN, ""), noisy) | stock


def passing_lines(line_list: Column) -> Column:
    """The lines that don't fail, neither by themselves nor as entries of a menu down the page."""
    def in_menu(entries: Column) -> Column:
        def every(i: Column) -> Column:
            return F.forall(F.slice(entries, i + 1, MENU_LINES), lambda e: e) & (i + MENU_LINES <= F.size(entries))

        return let(F.transform(entries, lambda e, i: every(i)), lambda starts: F.transform(
            starts, lambda s, i: F.exists(F.slice(starts, F.greatest(i - MENU_LINES + 2, F.lit(1)), F.least(
                i + 1, F.lit(MENU_LINES))), lambda x: x)))

    alone = F.filter(line_list, lambda x: ~line_fails(x))
    entries = F.transform(line_list, lambda x: x.rlike(MENU_ENTRY))
    return let(entries, lambda e: F.when(
        F.size(F.filter(e, lambda x: x)) < MENU_LINES, alone).otherwise(let(in_menu(e), lambda menu: F.filter(
            line_list, lambda x, i: ~F.get(menu, i) & ~line_fails(x)))))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.3,
                min_words: int = 20, max_repeated_pct: int = 30) -> DataFrame:
    """The documents with `text` cleaned of failing lines, their figures and a verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (of the whole original
    text), lost_words (words on failing lines), base_failed and kept. A document is kept if it
    has `min_words`, at most `max_repeated_pct` percent repeated words, and loses at most
    `max_lost` of its words. A null text stays null and is not kept. Every input row gives one
    row; repeated rows are judged alike, and columns named like an added one are replaced.
    """
    whole = F.col("row")[text]
    split = packed(docs).select("row", words(whole).alias("words"), lines(whole).alias("lines"))
    judged = split.select(
        "row", "words", "lines",
        passing_lines(F.col("lines")).alias("passing"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "").alias("filled"))
    figures = judged.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(whole, F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.when(whole.isNotNull(), F.array_join("passing", "\n")).alias("clean"),
        F.when(F.size("passing") == F.size("lines"), F.lit(0)).otherwise(
            F.size("words") - F.size(words(F.array_join("passing", "\n")))).cast("long").alias("lost"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    return unpacked(figures, {
        text: F.col("clean"),
        **{c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                 "n_repeat_words")},
        "lost_words": F.col("lost"),
        "base_failed": failed,
        "kept": ~failed & (F.col("lost") <= max_lost * F.col("n_words")),
    }, docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_words")
