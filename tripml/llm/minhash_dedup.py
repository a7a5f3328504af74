"""Near-duplicate documents by word shingles, found with SetSketch registers.

Each register of a sketch holds the smallest of a document's exponential hash values on a
scale of steps by a constant factor, cut off at both ends. Sketches of parts merge by their
maximum, and two registers agree about as often as the sets overlap. Documents that agree on
all registers of a band are candidates; how all registers compare gives the likelihood of
every overlap, and pairs that may reach the threshold are confirmed on their full sets.

Copies of one text can be many, so no group is expanded into pairs. Equal sets are one
candidate. In each band every document is first compared with the most central one of its
bucket, which connects almost all of a group. Only documents that are still apart from the
largest component of a bucket are then compared with the rest of it, in tiles of bounded size:
first by sketch, then the full sets of those that may be linked. A tile returns no more links
than connect its components, so many documents that are alike but not near copies give none.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.bpe import batches_of
from tripml.llm.components import component_labels
from tripml.llm.tables import read_table, saved

BANDS, ROWS = 40, 5          # overlaps of 0.8 share a band but for one pair in eight million
REGISTERS = BANDS * ROWS
BASE, TOP = 1.02, 1500       # factor between steps, and the highest register value
DOUBT = 12.5                 # log-likelihood by which a pair may fall short: five standard deviations
TILE = 512                   # documents on each side of a tile
FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (2, REGISTERS), np.uint32) * np.uint32(2) + np.uint32(1)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z lower-cased; of all words if
    there are fewer; none without words."""
    words = text.encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    size = min(size, len(h))
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ h[k: len(h) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of non-empty sets, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in FACTORS.T], axis=1)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype("<u2")


def may_overlap(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketch pairs allow a Jaccard similarity of ``percent``, by joint likelihood.

    With known set sizes, an overlap fixes how likely a register of one sketch is above,
    below or equal to the other's."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    fit = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(np.maximum(1 - up - down, 1e-9))
    return fit[:, percent:].max(axis=1) >= fit.max(axis=1) - DOUBT


def numbered(value: Column, number: Column) -> Column:
    """A 64-bit hash whose last six bits are the number of a band."""
    return value.bitwiseAND(F.lit(-64)).bitwiseOR(number)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full sets overlap by ``percent`` or more."""
    def check(batches):
        for p in batches:
            left, right = ([np.frombuffer(s, "<u8") for s in p[c]] for c in ("set_a", "set_b"))
            sketch = [np.frombuffer(b"".join(p[c]), "<u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b")]
            likely = may_overlap(*sketch, *(np.array([len(s) for s in side]) for side in (left, right)), percent)
            keep = np.zeros(len(p), bool)
            for i in np.flatnonzero(likely):
                both = len(np.intersect1d(left[i], right[i], assume_unique=True))
                keep[i] = 100 * both >= percent * (len(left[i]) + len(right[i]) - both)
            yield p.loc[keep, ["a", "b"]]

    side = [sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    return pairs.join(side[0], "a").join(side[1], "b").mapInPandas(check, "a long, b long")


def stragglers(members: DataFrame, labels: DataFrame, sketch: DataFrame, percent: int) -> DataFrame:
    """Documents still to compare on full sets, ``(tile, id, label, apart, other)``.

    In each tile those marked ``apart``, which are outside the largest component of a bucket, may
    be linked to some of those marked ``other``, by their sketches. ``members`` has ``band, id``.
    A bucket's pairs are split into tiles of bounded size, and tiles are dealt evenly. A pair
    counts only in the first band that it shares."""
    known = members.join(labels, "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("label"))
    parts = known.groupBy("band", "label").agg(F.count("*").alias("n"))
    # A bucket of two has been compared; one of a single component has nothing to add.
    open_ = parts.groupBy("band").agg(F.count("*").alias("labels"), F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("top")
                                      ).where("labels > 1 AND n > 2").select(
        "band", F.col("top.label").alias("main"), F.ceil(F.col("n") / TILE).cast("int").alias("columns"),
        F.ceil((F.col("n") - F.col("top.n")) / TILE).cast("int").alias("lines"))
    rows = known.join(open_, "band")
    pick = F.xxhash64("id")
    column, line = F.pmod(pick, F.col("columns")).cast("int"), F.pmod(pick, F.col("lines")).cast("int")
    everyone = rows.withColumn("column", column).withColumn("line", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)))
    apart = rows.where("label <> main").withColumn("line", line).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    tiles = saved(everyone.withColumn("apart", F.lit(False)).unionByName(apart.withColumn("apart", F.lit(True))).select(
        numbered(F.xxhash64("band", "line", "column"), F.col("band").bitwiseAND(63)).alias("tile"), "id", "label", "apart",
        (F.col("label") == F.col("main")).alias("main")))
    groups = max(1, tiles.count() // 20_000)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("tile", kind="stable").reset_index(drop=True)
        registers = np.frombuffer(b"".join(group["sketch"]), "<u2").reshape(-1, REGISTERS)
        ids, label, n, apart, main, tile = (group[c].to_numpy() for c in ("id", "label", "n_shingles", "apart", "main", "tile"))
        ends = np.flatnonzero(np.diff(tile, append=tile[-1] + 1)) + 1
        open_ = np.zeros(len(group), bool)
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            here, number = np.arange(start, end), tile[start] & 63
            others = here[~apart[here]]
            for i in here[apart[here]]:
                # Two documents that are both apart meet twice, once from either side.
                with_ = others[(label[others] != label[i]) & (main[others] | (ids[others] > ids[i]))]
                before = (registers[with_, :number * ROWS] == registers[i, :number * ROWS]).reshape(len(with_), number, ROWS)
                with_ = with_[~before.all(axis=2).any(axis=1)]
                if len(with_):
                    with_ = with_[may_overlap(registers[[i]], registers[with_], n[[i]], n[with_], percent)]
                    open_[with_] = True
                    open_[i] |= len(with_) > 0
        found = group.loc[open_, ["tile", "id", "label", "apart"]].assign(other=~apart[open_])
        return found.groupby(["tile", "id", "label"], as_index=False).max()

    return (tiles.join(sketch.select("id", "n_shingles", "sketch"), "id").groupBy(F.pmod("tile", F.lit(groups)).alias("dealt"))
            .applyInPandas(compare, "tile long, id long, label long, apart boolean, other boolean"))


def tile_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is linked in each tile of :func:`stragglers`, by full sets."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, label, others = group["id"].to_numpy(), group["label"].to_numpy().copy(), np.flatnonzero(group["other"])
        members = [np.frombuffer(s, "<u8") for s in group["set"]]
        sizes = np.array([len(m) for m in members])
        values, codes = np.unique(np.concatenate(members), return_inverse=True)
        ends = np.cumsum(sizes)
        theirs = np.concatenate([codes[ends[j] - sizes[j]: ends[j]] for j in others])
        starts = np.cumsum(sizes[others]) - sizes[others]
        links = []
        for i in np.flatnonzero(group["apart"]):
            if (label[others] == label[i]).all():
                continue
            own = np.zeros(len(values), bool)
            own[codes[ends[i] - sizes[i]: ends[i]]] = True
            both = np.add.reduceat(own[theirs], starts, dtype=np.int64)
            near = others[100 * both >= percent * (sizes[others] + sizes[i] - both)]
            for j in near:
                if label[j] != label[i]:
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return tiles.join(sets.select("id", "set"), "id").groupBy("tile").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; the component is named after its smallest id, whose document is kept.
    NULL, empty and blank texts have no shingles and link with nothing. Ids are unique
    integers. Other columns are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sets_of(batch):
        hashes, at = WordHashes(), 0
        for part in batches_of(batch["text"].fillna("").tolist()):
            yield batch["id"].iloc[at: at + len(part)].to_numpy(), [shingle_set(t, words, hashes) for t in part]
            at += len(part)
            hashes.clear()

    def describe(batches):
        for batch in batches:
            for ids, sets in sets_of(batch):
                full = [i for i, s in enumerate(sets) if len(s)]
                sketch, digest = [None] * len(sets), [None] * len(sets)
                if full:
                    for i, row in zip(full, sketches([sets[i] for i in full]), strict=True):
                        sketch[i], digest[i] = row.tobytes(), xxhash.xxh3_128_digest(sets[i].tobytes())
                yield pd.DataFrame({"id": ids, "n_shingles": [len(s) for s in sets], "digest": digest, "sketch": sketch})

    found = saved(texts.mapInPandas(describe, "id long, n_shingles long, digest binary, sketch binary"))
    distinct = found.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    distinct = saved(distinct)

    band = F.explode(F.array(*[numbered(F.xxhash64(F.lit(i), F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS)), F.lit(i))
                               for i in range(BANDS)]))
    buckets = distinct.select("id", band.alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(buckets.join(shared, "band"))
    central = members.groupBy("id").agg(F.sum("n").alias("central"))
    placed = saved(members.join(central, "id").select("band", "id", "central"))
    hubs = placed.groupBy("band").agg(F.max(F.struct("central", (-F.col("id")).alias("minus"))).alias("hub")).select(
        "band", (-F.col("hub.minus")).alias("hub"))
    pairs = placed.join(hubs, "band").where("id <> hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()

    def full_sets(batches):
        for batch in batches:
            for ids, sets in sets_of(batch):
                yield pd.DataFrame({"id": ids, "set": [s.tobytes() for s in sets]})

    sets = saved(texts.join(central.select("id"), "id").mapInPandas(full_sets, "id long, set binary")
                 .join(distinct.select("id", "sketch"), "id"))
    links = saved(confirmed(pairs, sets, percent))
    labels = saved(component_labels(links))
    tiles = stragglers(placed.select("band", "id"), labels, distinct, percent)
    labels = component_labels(links.unionByName(tile_links(tiles, sets, percent)))
    classes = distinct.select("digest", F.col("id").alias("first")).join(
        labels.withColumnRenamed("id", "first"), "first", "left").select("digest", F.coalesce("component_id", "first").alias("of"))
    component = F.coalesce("of", "id")
    return found.select("id", "n_shingles", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus by pairs of words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
