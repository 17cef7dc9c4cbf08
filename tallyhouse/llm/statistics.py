"""Statistics of whole texts as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_stops", "n_exclaims", "n_capitals",
              "n_letters", "n_wordless", "n_symbol_kinds", "n_lines", "n_dup_lines", "n_repeat_words"]


#: A window's key keeps its position in so many low bits; a string has fewer words than that allows.
_PLACE_BITS = 30


def _window_keys(words: Column) -> Column:
    """One number per three-word window, ascending: part of its hash, then its position."""
    place = (1 << _PLACE_BITS) - 1
    return F.sort_array(F.transform(words, lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))


def _alike_keys(keys: Column) -> Column:
    """The keys whose part of the hash is also a neighbour's; few in ordinary text."""
    alike = lambda a, b: a.bitwiseXOR(b) < (1 << _PLACE_BITS)
    return F.filter(keys, lambda key, i: alike(key, F.get(keys, i + 1)) | alike(key, F.get(keys, i - 1)))


def _repeated_windows(words: Column, keys: Column) -> Column:
    """Positions of the windows that the text has at least twice, ascending.

    Equal windows have neighbouring keys. The words themselves are compared, so a
    collision of hashes counts nothing.
    """
    place = (1 << _PLACE_BITS) - 1
    at = lambda key: key.bitwiseAND(F.lit(place)).cast("int")

    def equal(a: Column, b: Column) -> Column:
        same = F.lit(True)
        for k in range(3):
            same = same & (F.get(words, at(a) + k) == F.get(words, at(b) + k))
        return F.coalesce(same, F.lit(False))

    return F.sort_array(F.transform(F.filter(
        keys, lambda key, i: equal(key, F.get(keys, i + 1)) | equal(key, F.get(keys, i - 1))), at))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add :data:`STATISTICS` of each row's text; columns of these names are replaced.

    * ``n_words``, ``word_chars``: words, and code points in them;
    * ``n_symbols``: characters of ``#*$%&|<>``; ``n_stops``, ``n_exclaims``,
      ``n_capitals``: full stops and question marks, exclamation marks, upper-case letters;
    * ``n_letters``, ``n_wordless``: letters, and words without one; ``n_symbol_kinds``: different symbols;
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one;
    * ``n_repeat_words``: words in three-word windows that the text has twice or more.

    A null text counts as an empty one: every statistic is 0. The work is one
    pass over each text without a shuffle; time grows with n log n of its words.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    long = lambda column: column.cast("long")
    rows = docs.withColumns({
        "__words": F.array_remove(F.split(content, WHITE_SPACE), ""),
        "__lines": F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != ""),
        "__marks": F.regexp_replace(content, r"[^#*$%&|<>.?!]+", ""),
        "__letters": F.regexp_replace(content, r"[^\p{L}\x20\x09-\x0D]+", ""),
    })
    words, marks, letters = F.col("__words"), F.col("__marks"), F.col("__letters")
    rows = rows.withColumn("__keys", _window_keys(words))
    rows = rows.withColumn("__keys", _alike_keys(F.col("__keys")))
    rows = rows.withColumn("__found", _repeated_windows(words, F.col("__keys")))
    found = F.col("__found")
    covered = F.aggregate(
        F.transform(found, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return rows.withColumns({
        "n_words": long(F.size(words)),
        "word_chars": long(F.length(F.array_join(words, ""))),
        "n_symbols": long(F.length(F.regexp_replace(marks, "[.?!]+", ""))),
        "n_stops": long(F.length(F.regexp_replace(marks, "[^.?]+", ""))),
        "n_exclaims": long(F.length(F.regexp_replace(marks, "[^!]+", ""))),
        "n_letters": long(F.length(F.regexp_replace(letters, WHITE_SPACE, ""))),
        "n_wordless": long(F.size(words) - F.size(F.array_remove(F.split(letters, WHITE_SPACE), ""))),
        "n_capitals": long(F.length(F.regexp_replace(letters, r"\P{Lu}+", ""))),
        "n_symbol_kinds": long(sum(F.contains(marks, F.lit(symbol)).cast("int") for symbol in "#*$%&|<>")),
        "n_lines": long(F.size("__lines")),
        "n_dup_lines": long(F.size("__lines") - F.size(F.array_distinct("__lines"))),
        "n_repeat_words": long(covered),
    }).drop("__words", "__lines", "__marks", "__letters", "__keys", "__found")


def share(part: str, whole: str) -> Column:
    """``part / whole``, 0 where the whole is 0."""
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
