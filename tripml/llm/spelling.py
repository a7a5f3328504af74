"""Spelling variants: words one edit apart, from the sorted rotations of all words.

A word with an end mark is rotated so that each of its letters comes last in turn. Rotations that
are equal but for their last letter then lie next to each other, and they are the words that differ
in that one letter. A rotation of a shorter word that equals them without that letter is the word
that lacks it. Such a group has no more words than there are letters, however large the corpus, and
each of its rows is given only the number of its neighbours and the most frequent one.
"""

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripml.llm.tables import saved

LETTERS = "a-zÀ-ÿ"  # of lower-cased words
MARK = "$"


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 7, limit: int = 1_000_000) -> DataFrame:
    """How often each word of ``min_chars`` letters or more occurs: ``word, n``.

    A task remembers ``limit`` words at most before it passes their counts on."""
    pattern = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(pattern.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(seen) >= limit:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_of(rotation: Column, last: Column) -> Column:
    """The word with that rotation and the letter that was taken off its end."""
    return F.concat(F.substring_index(rotation, MARK, -1), last, F.substring_index(rotation, MARK, 1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near`` for every one of ``words (word, n)`` that has words one edit apart.

    ``near.word`` is the most frequent of them, the first in code-point order if several are."""
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    after = F.expr("substring(word, at + 1)")
    whole = at.select(F.concat(after, F.lit(MARK), F.expr("left(word, at)")).alias("rotation"), F.lit("").alias("last"), "n")
    short = at.where("at < length(word)").select(
        F.concat(F.expr("substring(word, at + 2)"), F.lit(MARK), F.expr("left(word, at)")).alias("rotation"),
        F.expr("substring(word, at + 1, 1)").alias("last"), "n")
    # A letter taken from a run of equal ones gives the same word each time; the first time counts.
    rows = whole.unionByName(short).withColumn("first", F.col("last") != F.right("rotation", F.lit(1)))

    group = Window.partitionBy("rotation").orderBy(F.col("last") == "", F.desc("n"), "last").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct("n", "last")
    longer = F.col("last") != ""
    found = rows.select(
        "rotation", "last", "n", "first", F.count("*").over(group).alias("size"), F.nth_value(row, 1).over(group).alias("top"),
        F.nth_value(row, 2).over(group).alias("second"), F.count(F.when(longer, 1)).over(group).alias("n_longer"),
        F.count(F.when(longer & F.col("first"), 1)).over(group).alias("n_first"),
        F.max(F.when(~longer, F.col("n"))).over(group).alias("n_shorter"),
        F.nth_value(F.when(longer & F.col("first"), row), 1, True).over(group).alias("top_first")).where("size > 1")

    def named(near: Column) -> Column:
        return F.when(near.isNotNull(), F.struct((-near["n"]).alias("order"), word_of(F.col("rotation"), near["last"]).alias("word")))

    other = F.when(F.col("top.last") == F.col("last"), F.col("second")).otherwise(F.col("top"))
    other = F.when(other["last"] != "", other)
    shorter = F.when(F.col("first"), F.struct(F.col("n_shorter").alias("n"), F.lit("").alias("last")))
    shorter = F.when(F.col("n_shorter").isNotNull(), shorter)
    return found.select(
        word_of(F.col("rotation"), F.col("last")).alias("word"),
        F.when(longer, F.col("n_longer") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("n_first")).alias("n_near"),
        F.when(longer, F.least(named(other), named(shorter))).otherwise(named(F.col("top_first"))).alias("near"),
    ).where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word with the more usual word that it may be a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of letters up to U+00FF, with A-Z lower-cased, of ``min_chars`` letters and
    ``min_count`` occurrences or more. ``form`` is the most frequent word that one inserted, deleted or
    replaced letter away, if it is ``times`` times as frequent, else NULL; ``root`` is where following
    forms ends. NULL and empty texts have no words, repeated rows count each time, and other columns
    are ignored. An empty table gives an empty result."""
    words = saved(word_counts(docs, text_col, min_chars).where(F.col("n") >= min_count))
    near = words.join(near_words(words), "word", "left")
    usual = -F.col("near.order") >= times * F.col("n")
    near = saved(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.order")).alias("form_n")))
    forms = near.where("form IS NOT NULL")
    roots, steps = forms.select("word", F.col("form").alias("root")), forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    most = near.agg(F.max("n")).first()[0] or 0
    reach = min_count * times * times  # frequency of a word two forms away, at least
    while reach <= most:
        roots = roots.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= times
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
