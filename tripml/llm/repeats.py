"""Passages that repeat within and across documents, from suffix trees split by prefix.

A suffix tree over all words of a corpus has a deep internal node for every repeated passage. It is
built in parts, each of suffixes that begin alike. Of neighbouring suffixes only the one whose first
words have the lowest hash leads a part, so equal passages meet in the same part wherever they stand.
First the prefixes alone are compared, as hashes: those that no other suffix shares are leaves and
need no text. The others are sent with their words. Very common prefixes are lengthened until they
fill the whole passage, which splits their parts. Parts are sorted suffixes; where neighbours agree
for ``size`` words they lie below one deep node, and all but the earliest of them are repeats.
"""

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.bpe import batches_of
from tripml.llm.minhash_dedup import WordHashes
from tripml.llm.tables import read_table

PART_BYTES = 8_000_000       # text whose suffixes are compared at once
COMMON = 1000                # prefixes that are lengthened
LAST = 2**63 - 1             # documents without an id come last


def leading_suffixes(texts: list[bytes], size: int, lead: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages of ``size`` words that have the same leading suffix.

    Returns for each run its text, its first word, how many passages it has, and the hash of the
    ``lead`` words that begin the leading suffix."""
    hashes, words = WordHashes(), [t.split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    h = np.fromiter((hashes[w] for text in words for w in text), np.uint64, int(lengths.sum()))
    if len(h) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    prefix = np.zeros(len(h) - lead + 1, np.uint64)
    for k in range(lead):
        prefix = (prefix ^ h[k: k + len(prefix)]) * np.uint64(0x9E3779B97F4A7C15)
        prefix ^= prefix >> np.uint64(29)
    passages = len(h) - size + 1
    least, at = prefix[:passages].copy(), np.arange(passages)
    for k in range(1, size - lead + 1):
        lower = prefix[k: k + passages] < least
        least[lower] = prefix[k: k + passages][lower]
        at[lower] = np.flatnonzero(lower) + k
    text = np.repeat(np.arange(len(texts)), lengths)
    start = np.cumsum(lengths) - lengths
    inside = np.flatnonzero(text[:passages] == text[size - 1:])
    new = np.r_[True, (np.diff(at[inside]) != 0) | (np.diff(text[inside]) != 0)][: len(inside)]
    first = inside[new]
    count = np.diff(np.r_[np.flatnonzero(new), len(inside)])
    return text[first], first - start[text[first]], count, least[first]


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equally many integers, compressed."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join([c.astype(np.int64).tobytes() for c in columns]))


def unpacked(blobs, columns: int) -> np.ndarray:
    parts = [np.frombuffer(zstandard.ZstdDecompressor().decompress(b), np.int64).reshape(columns, -1) for b in blobs]
    return np.concatenate([np.zeros((columns, 0), np.int64), *parts], axis=1)


def dealt(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal parts together, the parts, and where each begins in it."""
    order = np.argsort(part, kind="stable")
    return order, *np.unique(part[order], return_index=True)


def prefixes_of(batches, size: int, lead: int):
    """Columns ``prefix, id, key, at, count`` of all leading suffixes, for some million characters at a time."""
    for batch in batches:
        ids, keys, done = batch["id"].to_numpy(), batch["key"].to_numpy(), 0
        for texts in batches_of(batch["text"].tolist()):
            text, at, count, prefix = leading_suffixes([t.encode("utf-8", "replace") for t in texts], size, lead)
            yield np.stack([prefix.view(np.int64), ids[done + text], keys[done + text], at, count])
            done += len(texts)


def common_prefixes(docs: DataFrame, size: int, lead: int, look_at: int = 5000) -> frozenset[int]:
    """The most common prefixes of about ``look_at`` documents. Which these are never changes a result."""
    def count(batches):
        for found in prefixes_of(batches, size, lead):
            prefix, n = np.unique(found[0], return_counts=True)
            yield pd.DataFrame({"prefix": prefix, "n": n}).nlargest(COMMON, "n")

    seen = docs.sample(min(1.0, look_at / max(1, docs.count())), seed=5).mapInPandas(count, "prefix long, n long")
    return frozenset(r.prefix for r in seen.groupBy("prefix").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "prefix").limit(COMMON).collect())


def shared_prefixes(docs: DataFrame, parts: int, size: int, lead: int) -> DataFrame:
    """``id, key, prefixes, runs``: leading suffixes of each document whose prefix occurs elsewhere too.

    A run of passages is the number of its first word, shifted by 32 bits, and their number.
    Prefixes that repeat within a task are known to be shared and sent to be compared only once."""
    def send(batches):
        for found in prefixes_of(batches, size, lead):
            _, one, which, times = np.unique(found[0], return_index=True, return_inverse=True, return_counts=True)
            known, open_ = found[:, times[which] > 1], found[:, one]
            rows = []
            for shared, entries, by in ((True, known, known[1] * 31 + known[2]), (False, open_, open_[0])):
                order, numbers, starts = dealt(by.view(np.uint64) % np.uint64(parts))
                rows += [(int(n), shared, packed(*entries[:, at])) for n, at in zip(numbers, np.split(order, starts[1:]), strict=False)]
            yield pd.DataFrame(rows, columns=["part", "shared", "entries"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known, open_ = (unpacked(group.loc[group["shared"] == shared, "entries"], 5) for shared in (True, False))
        _, which, times = np.unique(open_[0], return_inverse=True, return_counts=True)
        found = np.concatenate([known, open_[:, times[which] > 1]], axis=1)
        return pd.DataFrame({"id": found[1], "key": found[2], "prefix": found[0], "run": found[3] << 32 | found[4]})

    return (docs.mapInPandas(send, "part long, shared boolean, entries binary").groupBy("part")
            .applyInPandas(compare, "id long, key long, prefix long, run long").distinct().groupBy("id", "key").agg(
                F.collect_list("prefix").alias("prefixes"), F.collect_list("run").alias("runs")))


def repeated_words(docs: DataFrame, spots: DataFrame, parts: int, size: int, common: frozenset[int]) -> DataFrame:
    """``id, key, ranges``: words in passages of ``size`` words that also begin earlier.

    A range is the number of its first word, shifted by 32 bits, and its length."""
    def send(batches):
        for batch in batches:
            first, repeats = {}, []
            for *place, text, prefixes, runs in batch[["id", "key", "text", "prefixes", "runs"]].itertuples(index=False):
                words = text.encode("utf-8", "replace").split()
                for prefix, run in zip(prefixes.tolist(), runs.tolist(), strict=True):
                    at, count, longer = run >> 32, run & 2**32 - 1, prefix in common
                    for start, many in ((at + k, 1) for k in range(count)) if longer else ((at, count),):
                        passage = b" ".join(words[start: start + many + size - 1])
                        here, before = (*place, start), first.get(passage)
                        if before is None or here < before[0]:
                            first[passage] = here, many, xxhash.xxh3_64_intdigest(passage) if longer else prefix & 2**64 - 1
                        if before is not None and before[0] != here:
                            # The same words came up in this task: the later ones need no comparison.
                            repeats.append((*max(here, before[0]), many + size - 1))
            suffixes = np.array([(*here, many) for here, many, _ in first.values()], np.int64).reshape(-1, 4)
            order, numbers, starts = dealt(np.array([p % parts for _, _, p in first.values()], np.int64))
            passages = list(first)
            yield pd.DataFrame([(int(n), packed(*suffixes[at].T), zstandard.ZstdCompressor(level=1).compress(b"\n".join([passages[i] for i in at])))
                                for n, at in zip(numbers, np.split(order, starts[1:]), strict=False)], columns=["part", "suffixes", "texts"])
            if repeats:
                repeats = np.array(repeats, np.int64)
                order, numbers, starts = dealt(repeats[:, 0] % parts)
                yield pd.DataFrame([(int(n), packed(*repeats[at].T), None) for n, at in zip(numbers, np.split(order, starts[1:]), strict=False)],
                                   columns=["part", "suffixes", "texts"])

    def subtree(group: pd.DataFrame) -> pd.DataFrame:
        ready = group["texts"].isna()
        repeats = [unpacked(group.loc[ready, "suffixes"], 4)]
        suffixes = []
        for places, texts in zip(group.loc[~ready, "suffixes"], group.loc[~ready, "texts"], strict=True):
            for (*place, start, many), text in zip(unpacked([places], 4).T.tolist(), zstandard.ZstdDecompressor().decompress(texts).split(b"\n"), strict=True):
                ends = [i for i, c in enumerate(text) if c == 32] if many > 1 else []
                for k in range(many):
                    label = text[ends[k - 1] + 1 if k else 0: ends[k + size - 1] if k + 1 < many else None]
                    suffixes.append((label, *place, start + k))
        suffixes.sort()
        found, node = [], (None,)
        for suffix in suffixes:
            if suffix[0] != node[0]:
                node = suffix  # the earliest below this node
            elif suffix != node:
                found.append((*suffix[1:], size))
        found = np.concatenate([*repeats, np.array(found, np.int64).reshape(-1, 4).T], axis=1)
        id_, key, start, words = found[:, np.lexsort((found[2], found[1], found[0]))]
        # Passages that overlap or touch are one range.
        new = np.r_[True, (np.diff(id_) != 0) | (np.diff(key) != 0) | (start[1:] > start[:-1] + words[:-1])][: len(id_)]
        new = np.flatnonzero(new)
        end = np.maximum.reduceat(start + words, new) if len(new) else start
        return pd.DataFrame({"id": id_[new], "key": key[new], "range": start[new] << 32 | end - start[new]})

    return (docs.join(spots, ["id", "key"]).mapInPandas(send, "part long, suffixes binary, texts binary").groupBy("part")
            .applyInPandas(subtree, "id long, key long, range long").groupBy("id", "key").agg(F.collect_list("range").alias("ranges")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20, lead: int = 10) -> DataFrame:
    """Every document without the passages that begin earlier too: ``id_col, n_words, n_removed, kept``.

    Words are parted by ASCII white space. A word goes if it lies in ``size`` consecutive words of its
    document that are also found at an earlier place: in one with a smaller id, or further up in the
    same one. All passages are judged on the input. ``kept`` joins the remaining words by one space.
    NULL and empty texts have no words. Ids are integers; documents without one come last. Rows that
    repeat an id and its text are one document and all get the same result. Other columns are ignored."""
    def remove(batches):
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                words = text.encode("utf-8", "replace").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if ranges is not None:
                    np.add.at(gone, ranges >> 32, 1)
                    np.add.at(gone, (ranges >> 32) + (ranges & 2**32 - 1), -1)
                stay = np.cumsum(gone)[:-1] == 0
                kept = words if stay.all() else [words[i] for i in np.flatnonzero(stay)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            yield pd.concat([batch[["id", "missing"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])], axis=1)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col), F.lit(LAST)).cast("long").alias("id"), F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).alias("key"),
                       text.alias("text"), F.col(id_col).isNull().alias("missing"))
    parts = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    # Both joins read the texts with the same columns, so that Spark shuffles them once.
    ranges = repeated_words(rows, shared_prefixes(rows, parts, size, lead), parts, size, common_prefixes(rows, size, lead))
    kind = docs.schema[id_col].dataType
    return rows.join(ranges, ["id", "key"], "left").mapInPandas(
        remove, "id long, missing boolean, n_words long, n_removed long, kept string").select(
        F.when(~F.col("missing"), F.col("id")).cast(kind).alias(id_col), "n_words", "n_removed", "kept")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 20 words, and a digest of the rest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
