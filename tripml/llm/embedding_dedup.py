"""Near-duplicate vectors by cosine, from int8 tile products with rigorous error bounds.

Vectors are scaled to length 1 and rounded to 8-bit multiples of a step of their own; what
rounding lost is kept as one number each. Tiles of vectors are multiplied in that form. The
losses bound the error of every product, so most pairs are surely below or above the
threshold, and only those in between are computed again in double precision.

All vectors meet all others: high-dimensional vectors without cluster structure allow no exact
pruning. Tiles keep memory bounded, and a task passes on counts and one link per vector, never
its pairs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.components import component_labels
from tripml.llm.tables import read_table, saved

STRIP = 512  # rows of a tile multiplied at once


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the step of each, and the length of what rounding lost."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1) + 1e-12


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors (rows of both tiles) with a cosine of ``threshold`` or more."""
    (a, step_a, lost_a), (b, step_b, lost_b) = quantise(left), quantise(right)
    exact = np.float32 if left.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # whole numbers stay exact
    b = b.astype(exact).T
    length_b = 1 + lost_b  # of the rounded vectors, at most
    most = (lost_a.max() * length_b.max() + lost_b.max()) + 1e-6
    rows, columns = [], []
    for at in range(0, len(left), STRIP):
        strip = slice(at, at + STRIP)
        near = (a[strip].astype(exact) @ b) * step_b.astype(exact)
        i, j = np.nonzero(near >= ((threshold - most) / step_a[strip]).astype(exact)[:, None])
        if same:
            i, j = i[i + at < j], j[i + at < j]
        cosine = near[i, j] * step_a[strip][i]
        error = lost_a[strip][i] * length_b[j] + lost_b[j] + 1e-6
        sure = cosine - error >= threshold
        unsure = np.flatnonzero(~sure & (cosine + error >= threshold))
        for part in np.array_split(unsure, len(unsure) // 100_000 + 1):
            sure[part] = np.einsum("ij,ij->i", left[i[part] + at], right[j[part]]) >= threshold
        rows.append(i[sure] + at)
        columns.append(j[sure])
    return np.concatenate(rows), np.concatenate(columns)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0 to n - 1, the smallest that the edges reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 tile_rows: int = 8192) -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``.

    Vectors that are NULL, zero, or hold NULL or non-finite components link with nothing, and
    neither do vectors of another length. Ids must be unique integers; a repeated id counts as
    one vertex. Other columns are ignored."""
    def unit(batches):
        for batch in batches:
            out = []
            for v in batch["vector"]:
                v = None if v is None else np.asarray([np.nan if x is None else x for x in v], float)
                largest = 0 if v is None or not len(v) else np.abs(v).max()
                if largest > 0 and np.isfinite(largest):
                    v = v / largest
                    out.append((v / np.linalg.norm(v)).tobytes())
                else:
                    out.append(None)
            yield pd.DataFrame({"id": batch["id"], "unit": out})

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = saved(rows.mapInPandas(unit, "id long, unit binary").where("unit IS NOT NULL"))
    tiles = -(-usable.count() // tile_rows) or 1
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    others = F.sequence(F.lit(0), F.lit(tiles - 1))
    dealt = usable.withColumn("tile", tile).withColumn("other", F.explode(others)).select(
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "unit",
        F.length("unit").alias("size"))

    def compare(key, group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        units = np.frombuffer(b"".join(group["unit"]), "<f8").reshape(len(group), -1)
        first = np.flatnonzero(group["tile"].to_numpy() == key[0])
        second = first if key[0] == key[1] else np.flatnonzero(group["tile"].to_numpy() == key[1])
        if not len(first) or not len(second):
            return pd.DataFrame({"id": [], "links": [], "near": []})
        a, b = tile_links(units[first], units[second], threshold, key[0] == key[1])
        a, b = first[a], second[b]
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        near = ids[order][smallest_reachable(len(ids), place[a], place[b])[place]]
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "near": near[found]})

    found = saved(dealt.groupBy("low", "high", "size").applyInPandas(compare, "id long, links long, near long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    return rows.select("id").join(counts, "id", "left").join(labels, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector of the embeddings table."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
