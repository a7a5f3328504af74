"""Exact duplicates, with frequent texts split off before the shuffle.

Texts are equal when they are identical without ASCII white space. A Misra-Gries
summary per task finds the digests that may be frequent. Their exact winners are few, so
they are broadcast and their copies are resolved where they are read. Only the other
digests, none of which holds more than ``2 / counters`` of all rows, are shuffled.
"""

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripml.llm.tables import read_table, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def shrink(counts: Counter, counters: int) -> Counter:
    """Misra-Gries reduction: subtract the first count that has no room from all counts."""
    if len(counts) <= counters:
        return counts
    cut = counts.most_common(counters + 1)[-1][1]
    return Counter({k: n - cut for k, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Digests that may make up ``1 / counters`` of all rows or more; at most ``counters`` rows.

    Every digest with more than ``2 / counters`` of the rows is among them. ``digests`` has
    the one column ``digest``."""

    def summarize(batches):
        counts = Counter()
        for batch in batches:
            counts.update(batch["digest"].value_counts().to_dict())
            counts = shrink(counts, counters)
        if counts:
            yield pd.DataFrame({"digest": list(counts), "seen": list(counts.values())})

    rows = digests.count()
    return (digests.mapInPandas(summarize, "digest string, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") >= max(2, rows / counters)).select("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = 1024) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest id. NULL
    counts as empty, so all NULL, empty and blank texts are equal. Rows that repeat an id
    and text each get a row, with the same values. Other columns of ``docs`` are ignored;
    an empty table gives an empty result."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("n_chars"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest")))

    # The candidates are at most `counters` short rows, whatever the size of the table.
    candidates = F.broadcast(frequent_digests(rows.select("digest"), counters))
    best = F.struct((-F.col("n_chars")).alias("order"), F.col("id").alias("id"))
    winners = saved(rows.join(candidates, "digest").groupBy("digest").agg(
        F.min(best)["id"].alias("keep_id"), F.count("*").alias("group_size")))

    marked = rows.join(F.broadcast(winners), "digest", "left")
    frequent = marked.where("group_size IS NOT NULL").select("id", "digest", "keep_id", "group_size")
    same = Window.partitionBy("digest")
    others = marked.where("group_size IS NULL").select(
        "id", "digest", F.min(best).over(same)["id"].alias("keep_id"), F.count("*").over(same).alias("group_size"))
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each document of the corpus once white space is ignored."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
