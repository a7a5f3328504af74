"""Token ids of a corpus in compressed, searchable files.

Documents are range partitioned by id, tokenized and written as shards: files with one wavelet
matrix (:mod:`tripml.llm.wavelet`) for some millions of ids each, whatever a task's share of the
corpus. Spark's own writer commits the files, so a lost task leaves nothing half written and any
store that Spark can reach will do. A shard is ``TOKENS``, the length of its index and of its data,
the index (ids and token counts of its documents), the data and a line feed. No document is
without tokens, so a negative count marks one whose id is NULL.
"""

import json
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tripml.llm.bpe import batches_of, byte_letters
from tripml.llm.tables import read_table, saved, tokenizer_path
from tripml.llm.wavelet import WaveletMatrix
from tripml.storage import new_run_dir

MAGIC = b"TOKENS"
HEADER = struct.Struct("<6sQQ")
MEMO = 800_000
#: From the first character on that may need normalizing or is part of a mark; below U+0300 nothing combines.
ODD = re.compile("[^\n!-;=-~\xa1-\xac\xae-\u02ff][^\n]*")
END_OF_PART = 2**32 - 1  # no id of any vocabulary


def cut_bytes(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of consecutive runs of ids, given where each run ends."""
    whole, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
    return [whole[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


class WordTokenizer:
    """The ids that a tokenizer of the tokenizers library gives, remembered by word.

    No token spans white space, so a text's ids are those of its parts between blanks. A part
    that is new goes through the library: whole, or, when the definition only normalizes,
    lower-cases and splits by a pattern, in pieces. All new pieces of a batch then go to its BPE
    model as one text, which takes a third of the time of one call a piece."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_padding()
        self.whole.no_truncation()
        parsed = json.loads(definition)
        steps = [s["type"] for s in (parsed["normalizer"] or {}).get("normalizers", [])]
        cuts = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])
        plain = steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        plain = plain and all("<" in t["content"] for t in parsed["added_tokens"])
        self.pieces = regex.compile(cuts[0]["pattern"]["Regex"] + r"|\n") if plain else None
        self.model = Tokenizer(self.whole.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        self.letters = {b: c for c, b in byte_letters().items()}
        self.digits = max(16, (self.whole.get_vocab_size() - 1).bit_length())
        self.memo: dict[str, bytes] = {}
        self.piece_memo: dict[str, bytes] = {}

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Remember the ids of pieces, which hold no white space."""
        text = " ".join([p if p.isascii() else "".join([self.letters[b] for b in p.encode()]) for p in pieces])
        found = self.model.encode(text, add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        self.piece_memo.update(zip(pieces, cut_bytes(np.array(found.ids, "<u4"), np.cumsum(sizes)), strict=True))

    def _learn(self, parts: list[str]) -> None:
        joined, odd = "\n".join(parts) + "\n", set(parts)
        if self.pieces:
            odd = {joined[joined.rfind("\n", 0, m.start()) + 1: m.end()] for m in ODD.finditer(joined)}
        plain = [p for p in parts if p not in odd]
        if plain:
            pieces = self.pieces.findall("\n".join(plain).lower() + "\n" if odd else joined.lower())
            wanted = set(pieces)
            if len(self.piece_memo) + len(wanted) > MEMO:
                self.piece_memo.clear()
            self.piece_memo["\n"] = END_OF_PART.to_bytes(4, "little")
            self._learn_pieces(list(wanted.difference(self.piece_memo)))
            ids = np.frombuffer(b"".join(map(self.piece_memo.__getitem__, pieces)), "<u4")
            ends = np.flatnonzero(ids == END_OF_PART)
            self.memo.update(zip(plain, cut_bytes(np.delete(ids, ends), ends - np.arange(len(ends))), strict=True))
        hard = list(odd)
        for part, found in zip(hard, self.whole.encode_batch(hard, add_special_tokens=False), strict=True):
            self.memo[part] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        blanks = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        if self.pieces:  # the tokenizer lower-cases all but its own marks, which hold a "<"
            blanks = pc.if_else(pc.match_substring(blanks, "<"), blanks, pc.ascii_lower(blanks))
        parts = pc.split_pattern(blanks, " ")
        coded = parts.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [w for w in words if w not in self.memo]
        if len(self.memo) + len(new) > MEMO:  # words that this batch shares with earlier ones are worth keeping
            self.memo = {w: self.memo[w] for w in words if w in self.memo}
        self._learn(new)
        # Each word's ids lie once in ``known``; the texts take them from there.
        found = [self.memo[w] for w in words]
        known = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, taken = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.cumsum(taken)
        ids = known[np.arange(taken.sum()) + np.repeat(starts[codes] - ends + taken, taken)]
        return np.split(ids, np.r_[0, ends][parts.offsets.to_numpy()[1:-1]])


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that its memory of words outlives a task."""
    return WordTokenizer(definition)


def pack_shard(doc_ids: list[int | None], tokens: list[np.ndarray], digits: int) -> bytes:
    """One shard of the file format."""
    index = zstandard.ZstdCompressor(level=3).compress(
        np.array([[i or 0 for i in doc_ids], [-len(t) if i is None else len(t) for i, t in zip(doc_ids, tokens, strict=True)]],
                 "<i8").tobytes())
    data = WaveletMatrix.build(np.concatenate(tokens), digits).to_bytes()
    return HEADER.pack(MAGIC, len(index), len(data)) + index + data


def unpack_shard(content: bytes) -> tuple[pd.arrays.IntegerArray, np.ndarray, WaveletMatrix]:
    """A shard's document ids, which may be missing, their token counts and the wavelet matrix."""
    magic, n_index, n_data = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    data = HEADER.size + n_index
    index = np.frombuffer(zstandard.ZstdDecompressor().decompress(content[HEADER.size: data]), "<i8").reshape(2, -1)
    ids = pd.arrays.IntegerArray(index[0].astype(np.int64), index[1] < 0)
    return ids, np.abs(index[1]), WaveletMatrix.from_bytes(content[data: data + n_data])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = 4_000_000) -> None:
    """Tokenize whole texts and write them under ``path`` in ascending order of id.

    Each document ends with ``end_id``; a NULL text counts as empty and has that id alone. Rows
    that repeat an id are written as they are, and those with a NULL id come first. A shard ends
    with the document that brings it to ``shard_tokens``. ``path`` must not exist yet."""
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def shards(batches):
        words = word_tokenizer(shared.value)
        ids, tokens, size = [], [], 0
        for batch in batches:
            texts, at = batch["text"].fillna("").tolist(), 0
            for part in batches_of(texts, 6_000_000):
                for found in words.encode(part):
                    ids.append(None if batch["missing"].iloc[at] else int(batch["id"].iloc[at]))
                    tokens.append(np.append(found, np.uint32(end_id)))
                    size, at = size + len(tokens[-1]), at + 1
                    if size >= shard_tokens:
                        yield pd.DataFrame({"shard": [pack_shard(ids, tokens, words.digits)]})
                        ids, tokens, size = [], [], 0
        if ids:
            yield pd.DataFrame({"shard": [pack_shard(ids, tokens, words.digits)]})

    # The text writer copies the bytes of a value as they are and adds a line feed.
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     # pandas would turn a column of integers with NULL into floats.
     .select(F.coalesce("id", F.lit(0)).alias("id"), F.isnull("id").alias("missing"), "text")
     .mapInPandas(shards, "shard binary").select(F.col("shard").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers. A document written without an id has a NULL one."""
    def documents(batches):
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                ids, counts, matrix = unpack_shard(content)
                tokens, ends = matrix.to_array().astype("<u4"), np.cumsum(counts)
                yield pd.DataFrame({
                    "first": -2**63 if ids[0] is pd.NA else int(ids[0]), "file": file, "doc_id": ids, "start": ends - counts,
                    "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(tokens[e - n: e].tobytes()) for e, n in zip(ends, counts, strict=True)]})

    rows = saved(spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content").mapInPandas(
        documents, "first long, file string, doc_id long, start long, n_tokens long, ids_crc32 long"))
    # One row per shard of millions of tokens.
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("first", "file").agg(F.sum("n_tokens").alias("size")).select(
        "file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(offsets, "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files under the 49k word vocabulary, and list what they hold."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)
