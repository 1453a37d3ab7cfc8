"""Line-first cleaning: judge every line, drop the bad ones, then judge the text.

Each line is tested for how it ends, for navigation marks, for boilerplate
phrases and for stray symbols.  Lines that fail are removed; a document that
loses more than three tenths of its characters that way is rejected.  Before that, a few
counts over the whole text reject documents that are very short or repeat
themselves.

Only built-in SQL functions are used and nothing is shuffled: a document is
judged where it is read.  A null text counts as a text without words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# A line of prose ends with one of these marks, perhaps followed by closing ones:
# Latin, Greek and Armenian, Arabic, Indic, Ethiopic, Burmese, Khmer, Tibetan, East Asian.
SENTENCE_END = r"""[.!?:;…‼⁇⁈⁉։՜՞؟۔؛।॥።፧፨၊။។៕།。！？．｡：；][\s"'”’»)\]」』]*$"""
MENU_MARKS = ("|", "»", "›", "→", "•", " > ", " / ")
STRAY_MARKS = SYMBOLS + "{}=~^"
SHOUTS = ("!!", "??")
# Phrases of page furniture rather than of the page's own text.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "accept cookies", "enable javascript", "lorem ipsum", "click here", "sign up", "log in", "subscribe now",
)


def _any(text: Column, parts) -> Column:
    found = F.lit(False)
    for part in parts:
        found = found | F.contains(text, F.lit(part))
    return found


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def split_words(text: Column) -> Column:
    """The words of ``text``: runs without space, tab, line feed, vertical tab,
    form feed or carriage return."""
    for mark in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that the text has twice or more.

    Windows are compared by 64-bit hashes.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )

    def starts(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.coalesce(x["h"] == F.get(o, i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    count = _bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                  .otherwise(_bind(starts(h), covered)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(count).cast("long")


def good_line(line: Column, marked: Column) -> Column:
    """Whether a line reads as prose: it ends like a sentence, holds no
    boilerplate phrase, fewer than two menu marks, and at most one stray mark or
    shout in fifty characters.  ``marked`` says that the text has such marks at
    all; other texts skip those counts."""
    menu = sum((_count(line, m) for m in MENU_MARKS[1:]), _count(line, MENU_MARKS[0]))
    stray = F.length(line) - F.length(F.translate(line, STRAY_MARKS, ""))
    for shout in SHOUTS:
        stray = stray + _count(line, shout)
    return (F.substring(line, -5, 5).rlike(SENTENCE_END)
            & ~_any(F.lower(line), BOILERPLATE)
            & (~marked | ((menu < 2) & (stray * 50 <= F.greatest(F.length(line), F.lit(50))))))


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 10,
                max_repeated: float = 0.2, min_left: float = 0.7) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``share_left`` and
    ``clean_text`` to every row of ``docs``.

    All rows return, with their other columns; columns of these names are
    replaced.  Null, empty and blank texts have no words and are not kept.  Lines may
    end in the marks of any script, such as the danda of Hindi.
    Repeated rows are judged alike.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(source, "\n"), lambda x: x.rlike(WORD))
    out = docs.withColumns({
        "_words": split_words(source), "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(source, f"[^{SYMBOLS}]+", "")).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "_marked": (F.col("n_symbols") > 0) | _any(source, MENU_MARKS + SHOUTS + tuple("{}=~^")),
        "_chars": F.aggregate("_lines", F.lit(0), lambda n, x: n + F.length(x)),
    })
    out = out.withColumn("_good", _bind(
        F.col("_marked"), lambda marked: F.filter("_lines", lambda line: good_line(line, marked))))
    clean = F.array_join("_good", "\n")
    left = F.aggregate("_good", F.lit(0), lambda n, x: n + F.length(x)) / F.greatest("_chars", F.lit(1))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 100 * max_repeated * F.col("n_words"))
    out = out.withColumns({"base_failed": failed, "share_left": left, "clean_text": clean})
    return (out.withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= min_left))
            .drop("_words", "_lines", "_good", "_chars", "_marked"))
