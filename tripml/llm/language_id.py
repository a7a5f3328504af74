"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is lower-cased, every run of non-letters becomes one boundary mark, and each run of
two to four characters picks a row of an embedding table by its hash. The mean row goes
through a linear layer and a softmax. The model is fitted in numpy by stochastic gradient
descent on a bounded sample of labelled documents and is a few megabytes at any corpus size.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripml.llm.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 16
GRAMS = (2, 3, 4)
BLOCK = 1 << 18  # characters handled at once
PIECE, PIECES = 250, 4  # characters of a piece that the model learns from, and pieces of a text


@cache
def letter_codes() -> np.ndarray:
    """For every code point: its lower-case form if it is a letter, else 0."""
    codes = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            codes[c] = ord(chr(c).lower()[0])
    return codes


def embedding_sums(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sum of its n-grams' rows of ``table``, and how many n-grams it has.

    Row 0 of the table must be zero: it stands for n-grams that would cross the end of a text."""
    found = [buckets_of(texts)] if texts else []
    sums, counts = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for starts, full, grams in found:
        for gram in grams:
            sums[full] += np.add.reduceat(table[gram], starts, axis=0)
            counts[full] += np.add.reduceat((gram != 0).astype(np.int64), starts)
    return sums, counts


def buckets_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash buckets of all n-grams: where each text with letters starts, which texts those
    are, and per n-gram length the bucket at every position. A boundary mark ends every text, so
    that even a single letter has an n-gram."""
    texts = [t + " " for t in texts]
    codes = letter_codes()[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)]
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letter = codes != 0
    first = np.r_[True, text_of[1:] != text_of[:-1]] if len(codes) else letter
    keep = letter | np.r_[False, letter[:-1]] & ~first  # one mark for a run of non-letters
    codes, text_of = codes[keep].astype(np.uint64), text_of[keep]
    full, starts = np.unique(text_of, return_index=True)
    ends = np.r_[starts[1:], len(codes)].astype(np.int64)
    grams = []
    for n in GRAMS:
        mixed = np.full(len(codes), n, np.uint64)
        for k in range(n):
            with_next = mixed[: max(0, len(codes) - k)]
            with_next *= np.uint64(0x100000001B3)
            with_next += codes[k:]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        bucket = (mixed >> np.uint64(48)).astype(np.int64)
        for k in range(1, n):
            last = ends - k
            bucket[last[last >= starts]] = 0
        grams.append(bucket)
    return starts, full, grams


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray      # BUCKETS x dimensions
    weights: np.ndarray    # dimensions x languages
    bias: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for every text; all zero without an n-gram."""
        pieces, owner = [], []
        for i, text in enumerate(texts):
            for at in range(0, len(text), BLOCK):
                pieces.append(text[at: at + BLOCK])
                owner.append(i)
        sums, counts = np.zeros((len(texts), self.table.shape[1])), np.zeros(len(texts))
        at = 0
        while at < len(pieces):
            end, size = at, 0
            while end < len(pieces) and (end == at or size + len(pieces[end]) <= BLOCK):
                size += len(pieces[end])
                end += 1
            s, c = embedding_sums(pieces[at:end], self.table)
            np.add.at(sums, owner[at:end], s)
            np.add.at(counts, owner[at:end], c)
            at = end
        logits = (sums / np.maximum(counts, 1)[:, None] @ self.weights + self.bias) / self.temperature
        return softmax(logits) * (counts > 0)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], dimensions: int = 8, epochs: int = 4, rate: float = 20.0,
          piece: int = PIECE, pieces: int = PIECES, keep_share: float = 0.999, seed: int = 7) -> LanguageModel | None:
    """Fit on pieces of labelled texts; NULL without a usable label.

    Every tenth text is left out of the fit and calibrates it: a temperature that makes the
    scores probabilities, and the score under which a text counts as rejected. That limit keeps
    ``keep_share`` of the texts left out and is never above one half."""
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    code = {lang: i for i, lang in enumerate(languages)}
    held = [i for i in range(len(texts)) if i % 10 == 9]
    cut = [(texts[i][at: at + piece], code[labels[i]]) for i in range(len(texts)) if i % 10 != 9
           for at in range(0, min(len(texts[i]), piece * pieces), piece)]
    table = rng.uniform(-0.1, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.3, (dimensions, len(languages)))
    bias = np.zeros(len(languages))
    seen = np.zeros(BUCKETS, bool)
    steps, step, batch = epochs * max(1, -(-len(cut) // 64)), 0, 64
    for _ in range(epochs):
        order = rng.permutation(len(cut))
        for at in range(0, len(cut), batch):
            chosen = [cut[i] for i in order[at: at + batch]]
            starts, full, grams = buckets_of([t for t, _ in chosen])
            if not len(full):
                continue
            y = np.array([label for _, label in chosen])[full]
            sizes = np.diff(np.r_[starts, len(grams[0])])
            index, owner = np.concatenate(grams), np.tile(np.repeat(np.arange(len(full)), sizes), len(grams))
            index, owner = index[index != 0], owner[index != 0]
            seen[index] = True
            n = np.maximum(np.bincount(owner, minlength=len(full)), 1)[:, None]
            hidden = np.stack([np.bincount(owner, table[index, d], len(full)) for d in range(dimensions)], 1) / n
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(y)), y] -= 1
            now = rate * (1 - step / steps) / len(y)
            back = (error @ weights.T / n)[owner]
            for d in range(dimensions):
                table[:, d] -= (now * np.bincount(index, back[:, d], BUCKETS)).astype(np.float32)
            weights -= now * 0.1 * hidden.T @ error
            bias -= now * 0.01 * error.sum(axis=0)
            step += 1
    table[~seen] = 0  # an n-gram that was never seen says nothing
    model = LanguageModel(languages, table, weights, bias)
    if held:
        y = np.array([code[labels[i]] for i in held])
        raw = np.log(np.maximum(model.scores([texts[i] for i in held]), 1e-30))
        loss = {t: -np.log(softmax(raw / t)[np.arange(len(y)), y] + 1e-9).mean() for t in (0.25, 0.5, 1.0, 2.0, 4.0)}
        model.temperature = min(loss, key=loss.get)
        top = softmax(raw / model.temperature).max(axis=1)
        model.min_score = float(min(0.5, np.quantile(top, 1 - keep_share)))
    return model


def is_held_out(id_col: str = "doc_id"):
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 600, slots: int = 20) -> LanguageModel | None:
    """Fit on up to ``per_language`` labelled documents of each language outside the held-out fifth.

    A hash of the id deals a language out over ``slots`` and picks as many documents from each. Of a
    long text the model sees four pieces of 250 characters, one from a hashed place in each quarter."""
    text, pick = F.col(text_col), F.xxhash64(F.col(id_col), F.lit(1))
    spare = F.greatest(F.length(text) - PIECE * PIECES, F.lit(0))
    pieces = [F.substring(text, 1 + PIECE * k + F.floor(spare * (k + F.pmod(F.xxhash64(F.col(id_col), F.lit(2 + k)), F.lit(1000)) / 1000)
                                                        / PIECES).cast("int"), F.lit(PIECE)) for k in range(PIECES)]
    each = Window.partitionBy("lang", "slot").orderBy("pick", "id")
    sample = (docs.where(F.col(lang_col).isNotNull() & text.isNotNull() & ~is_held_out(id_col))
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), pick.alias("pick"), F.pmod(pick, F.lit(slots)).alias("slot"),
                      F.concat(*pieces).alias("text"))
              .withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= -(-per_language // slots))
              .select("lang", "text", "pick", "id").toPandas().sort_values(["pick", "id", "text"]))
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, which replace columns of these names.

    A text that is NULL or has no letter is ``und`` with score 0; so is every text when there
    is no model. ``accepted`` is false for those and for scores under the model's limit."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        known = shared.value
        for texts in batches:
            texts = texts.fillna("").tolist()
            if known is None:
                yield pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "accepted": False})
                continue
            scores = known.scores(texts)
            best = scores.max(axis=1)
            names = np.array([*known.languages, UNDETERMINED], dtype=object)
            yield pd.DataFrame({"lang": names[np.where(best > 0, scores.argmax(axis=1), len(names) - 1)],
                                "score": best, "accepted": (best > 0) & (best >= known.min_score)})

    guess = F.pandas_udf(predict, "lang string, score double, accepted boolean", F.PandasUDFType.SCALAR_ITER)
    found = docs.withColumn("lang_pred", guess(F.col(text_col)))
    return found.withColumns({"score": F.col("lang_pred.score"), "accepted": F.col("lang_pred.accepted"),
                              "lang_pred": F.col("lang_pred.lang")})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs.select("doc_id", "text"), fit_language_model(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")
