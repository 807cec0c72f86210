"""Line-first quality rules.

Every line is judged by itself: lines made of symbols, menus, shouting or site
boilerplate are removed. A document that loses too much of its text this way is
rejected, and so is one with too few words or too many repeated word runs.
Built-in expressions only, with no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objlog.llm.common import count_chars, let, whole_row, word_list

#: Characters that prose rarely needs.
SYMBOLS = "#*$%&|<>"
#: Marks besides the bar that part the entries of menus.
MENU_MARKS = "•»›"
#: Phrases of site furniture; a short line that holds one is boilerplate.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "javascript is disabled", "log in to", "privacy policy", "read more", "sign up for", "subscribe to",
    "terms of service", "terms of use", "use of cookies",
)
#: A boilerplate line has at most this many characters.
BOILERPLATE_CHARS = 200


def bad_line(line: Column) -> Column:
    """True for a line that breaks a rule; blank lines break none.

    Punctuation: symbols for every third word, or doubled exclamation or
    question marks after every fifth. Navigation: a bar, bullet or guillemet
    for every fourth word. Boilerplate: a short line with a known phrase.
    """
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    doubled = F.length(line) - F.length(F.replace(F.replace(line, F.lit("!!"), F.lit("!")), F.lit("??"), F.lit("?")))
    return ((3 * count_chars(line, SYMBOLS) >= words)
            | (5 * doubled >= words)
            | (4 * count_chars(line, "|" + MENU_MARKS) >= words)
            | ((F.length(line) <= BOILERPLATE_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE))))


def clean_lines(text: Column, noise: Column) -> Column:
    """``text`` without its bad lines; ``noise`` is its number of symbols."""
    lower = F.lower(text)
    signs = [F.contains(text, F.lit(m)) for m in ("!!", "??", *MENU_MARKS)] + [
        F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE]
    clean = F.array_join(F.filter(F.split(text, "\n", -1), lambda x: ~bad_line(x)), "\n")
    return F.when((noise > 0) | reduce(or_, signs), clean).otherwise(text)  # most texts can't have a bad line


def repeated_run_words(words: Column) -> Column:
    """How many words stand inside 3-word runs that the list holds at least twice."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def places(hashes: Column) -> Column:
        """Where runs begin whose hash equals that of a neighbour in hash order."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: F.sort_array(F.transform(F.filter(
            o, lambda x, k: F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))

    def inside(hashes: Column) -> Column:
        covered = F.aggregate(
            places(hashes), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, at: F.struct((at + 3).alias("end"), (a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered["n"]).otherwise(0)

    return F.when(F.size(words) > 3, let(runs, inside)).otherwise(0).cast("long")


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5,
                  max_lost: float = 0.5) -> DataFrame:
    """Every document with its counts, its cleaned text and the verdict.

    Returns ``row`` (the whole input row), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words``, ``base_failed``, ``clean_text`` (without the bad
    lines) and ``kept``. A null, empty or blank text has no words and is
    rejected; repeated rows get equal verdicts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    spoken = F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^\\t-\\r ]"))

    def facts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_run_words(words).alias("n_repeat_words"))

    def verdict(n: Column, noise: Column, clean: Column) -> Column:
        failed = (n["n_words"] < min_words) | (n["n_repeat_words"] > max_repeated * n["n_words"])
        lost = F.length(text) - F.length(clean)
        return F.struct(
            n["n_words"].alias("n_words"), n["word_chars"].alias("word_chars"), noise.alias("n_symbols"),
            let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
            n["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"), clean.alias("clean_text"),
            (~failed & (lost <= max_lost * F.length(text))).alias("kept"))

    judged = let(let(word_list(F.col("text")), facts), lambda n: let(
        count_chars(text, SYMBOLS).cast("long"),
        lambda noise: let(clean_lines(text, noise), lambda clean: verdict(n, noise, clean))))
    # inline() runs once a row; later filters stay above it and never repeat the work
    return docs.select(whole_row(docs), F.inline(F.array(judged)))
