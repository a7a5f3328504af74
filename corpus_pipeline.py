"""Prepares a document corpus for training: stages applied in order, each written before the next.

Every stage takes ``(spark, docs, tables_dir)``, works on all rows of ``docs`` and returns
documents with the columns they came with; the last one adds their tokens. Until the sources are
mixed, each row also carries a key of its own, by which decisions find it: ids may be missing,
repeated or shared by different texts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm import bpe, exact_dedup, language_id, minhash_dedup, mixing
from tripml.llm.tables import read_table, tokenizer_path
from tripml.storage import new_run_dir


KEY = "corpus_row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique key, which is written so that every later read finds the same."""
    if KEY in docs.columns:
        return docs
    path = new_run_dir(spark, "corpus-keys")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those in no language that the labelled ones teach."""
    model = language_id.fit_language_model(docs)
    plain = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    known = language_id.identify_languages(plain, model).where("accepted").select("doc.*")
    return known if KEY in docs.columns else known.withColumn(KEY, F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the fullest of the documents that are equal but for white space, then the smallest id."""
    docs = _keyed(spark, docs)
    found = exact_dedup.exact_duplicates(docs.select(F.struct("doc_id", KEY).alias("row"), "text"), id_col="row")
    return docs.join(found.where("kept").select(f"row.{KEY}"), KEY, "left_semi")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    docs = _keyed(spark, docs)
    return docs.join(minhash_dedup.near_duplicates(docs, id_col=KEY).where("kept").select(KEY), KEY, "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks: not at all, once or twice."""
    docs = _keyed(spark, docs)
    copies = mixing.mix_sources(docs, id_col=KEY, pick=F.xxhash64("doc_id", "text")).where("copies > 0").select(KEY, "copies")
    return docs.join(copies, KEY).withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(KEY, "copies")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the BPE ids of every text as ``token_ids``."""
    return bpe.with_token_ids(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mixing", mixed_sources),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a Parquet table of this run."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
