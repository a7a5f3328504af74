"""Byte-level BPE encoding and decoding by last-token states over a trie of words.

The encoding of a word is fixed by the last token of each of its prefixes: the last token of
a prefix is the one suffix of it that is a token and that merging would leave apart from the
last token of what precedes it. Prefixes shared by several words therefore need that state
once. The distinct words of a batch enter a trie in sorted order, which visits it depth
first: each word continues the path of the one before it from where they part.
"""

import hashlib
import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.tables import read_table, tokenizer_path

#: How byte-level BPE cuts a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two other characters always begins a word.
CUT = re.compile(r"(?<=\S) (?=\S)")
MARKS = frozenset(".,;:!?")  # never part of the word before them
MEMO = 400_000  # words whose encoding a worker remembers
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a vocabulary file: printable
    Latin-1 for itself, the other bytes in order from code point 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in a ``tokenizer.json`` file."""

    def __init__(self, definition: dict):
        letters = byte_letters()
        ids = {k: i for k, i in definition["model"]["vocab"].items()}
        raw = {k: bytes(letters[c] for c in k) for k in ids}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for k, i in ids.items():
            self.bytes_of[i] = raw[k]
        for k, i in self.special.items():
            self.bytes_of[i] = k.encode()
        #: Token id for each suffix of a token, -1 where the suffix itself is no token.
        self.suffixes = {b[i:]: -1 for b in raw.values() for i in range(len(b))}
        self.suffixes |= {raw[k]: i for k, i in ids.items()}
        self.merge_rank, self.born = {}, [-1] * size
        self.left, self.right = list(range(size)), list(range(size))
        for rank, pair in enumerate(definition["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = ids[a], ids[b], ids[a + b]
            self.merge_rank[a, b] = rank
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, a, b
        self.apart: dict[int, bool] = {}
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def stays_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between neighbouring tokens ``a`` and ``b``.

        Undoes the merges of both tokens, latest first, and looks at the two pieces that meet
        at the border at each moment: they would have merged if their own merge came first."""
        ends_a = ends_b = NEVER  # when the piece on each side goes into a larger one
        while True:
            rank = self.merge_rank.get((a, b), NEVER)
            if rank < ends_a and rank <= ends_b and rank != NEVER:
                return False
            if self.born[a] < 0 and self.born[b] < 0:
                return True
            if self.born[a] > self.born[b]:
                ends_a, a = self.born[a], self.right[a]
            else:
                ends_b, b = self.born[b], self.left[b]

    def encode_words(self, words) -> dict[bytes, list[int]]:
        """Token ids of every distinct word, given as bytes."""
        suffixes, apart, stays_apart = self.suffixes, self.apart, self.stays_apart
        found: dict[bytes, list[int]] = {}
        last, width = [-1], [0]  # per prefix of the current path: its last token and that token's length
        before = b""
        for word in sorted(words):
            shared, limit = 0, min(len(word), len(before))
            while shared < limit and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], width[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while True:
                    token = suffixes[word[start:end]]
                    if token >= 0:
                        if start == 0:
                            break
                        pair = last[start] << 32 | token
                        fits = apart.get(pair)
                        if fits is None:
                            if len(apart) >= MEMO:
                                apart.clear()
                            fits = apart[pair] = stays_apart(last[start], token)
                        if fits:
                            break
                    start -= 1
                last.append(token)
                width.append(end - start)
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at -= width[at]
            found[word] = ids[::-1]
            before = word
        return found

    def _learn(self, pieces: set[str], memo: dict[str, bytes], lead: str) -> None:
        cut = {}
        for p in pieces:
            if p.isalpha():
                cut[p] = [lead + p]
            elif p[-1:] in MARKS and p[:-1].isalpha():
                cut[p] = [lead + p[:-1], p[-1]]
            else:
                cut[p] = WORDS.findall(lead + p)
        words = {w for words in cut.values() for w in words}
        new = words.difference(self.words)
        if len(self.words) + len(new) > MEMO:  # start anew with what these pieces need
            self.words.clear()
            new = words
        coded = {w.encode(): w for w in new}
        self.words.update((coded[w], array("I", ids).tobytes()) for w, ids in self.encode_words(coded).items())
        if len(memo) + len(pieces) > MEMO:
            memo.clear()
        get = self.words.__getitem__
        memo.update((p, get(w[0]) if len(w) == 1 else b"".join(map(get, w))) for p, w in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.special_cut.split(t) if any(map(t.__contains__, self.special)) else [t] for t in texts]
        cut = [[CUT.split(p) for p in part[::2]] for part in parts]
        missing = {p[0] for part in cut for p in part if p[0] not in self.first}
        known = {p[0]: self.first[p[0]] for part in cut for p in part if p[0] in self.first}
        if missing:
            self._learn(missing, self.first, "")
        known |= {p: self.first[p] for p in missing}
        words = set().union(*[p[1:] for part in cut for p in part])
        missing = words.difference(self.later)
        if len(self.later) + len(missing) > MEMO:  # start anew with what this batch needs
            self.later.clear()
            missing = words
        if missing:
            self._learn(missing, self.later, " ")
        get, out = self.later.__getitem__, []
        for part, pieces in zip(parts, cut, strict=True):
            ids = [known[pieces[0][0]], *map(get, pieces[0][1:])]
            for mark, piece in zip(part[1::2], pieces[1:], strict=True):
                ids += [self.special[mark].to_bytes(4, "little"), known[piece[0]], *map(get, piece[1:])]
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids in that form; bytes that are no UTF-8 become U+FFFD."""
        table = self.bytes_of
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder per Python worker, so that its memory of words outlives a task."""
    return ByteBpe(json.loads(definition))


def batches_of(texts: list[str], chars: int = 4_000_000):
    """Consecutive runs of texts with about ``chars`` characters."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= chars):
            size += len(texts[end])
            end += 1
        yield texts[at:end]
        at = end


def with_token_ids(docs: DataFrame, tokenizer: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``docs`` with the BPE ids of each whole text, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``, read where the job is started.
    NULL counts as empty, and an empty text has no ids. The new column replaces one of its name."""
    shared = _definition(docs, tokenizer)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = byte_bpe(shared.value)
        return pd.Series([ids for batch in batches_of(texts.fillna("").tolist(), 1_000_000) for ids in bpe.encode(batch)], dtype=object)

    return docs.withColumn(out_col, encode(F.col(text_col)))


def with_decoded_text(tokens: DataFrame, tokenizer: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text that its BPE ids stand for; NULL counts as no ids."""
    shared = _definition(tokens, tokenizer)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        bpe = byte_bpe(shared.value)
        return pd.Series([bpe.decode(i or b"") for i in ids], dtype=object)

    return tokens.withColumn(out_col, decode(F.col(ids_col)))


def _definition(df: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Round trip of every document: ``id_col, n_tokens, ids_sha256, decoded_sha256``.

    Encodes and decodes in one pass, so neither ids nor texts leave the task. Repeated rows
    each get a row; an empty table gives an empty result."""
    shared = _definition(docs, tokenizer)

    def digest(batches):
        bpe = byte_bpe(shared.value)
        for batch in batches:
            rows = []
            for texts in batches_of(batch["text"].fillna("").tolist(), 1_000_000):
                for ids in bpe.encode(texts):
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.concat([batch[["id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInPandas(
        digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary."""
    return encoding_digests(read_table(spark, tables_dir, "documents"),
                            tokenizer_path("byte_bpe_50k.json"))
