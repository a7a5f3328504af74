"""Secret scanning: keyword search first, exact patterns only at its hits, checksums last.

One Aho-Corasick pass over the lower-cased text finds every keyword a secret can begin with.
The pattern of that kind is then tried at the hit alone. Tokens that carry a checksum are
reported only if it is right. Runs of hexadecimal digits have no keyword; every 32nd
character is looked at instead, as no run of 32 can avoid all of these.
"""

import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

#: Per keyword kind: the words that open it, its pattern, the group that is measured and its least length.
KEYWORDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), 0, 40),
    "npm": (("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), 0, 40),
}
HEX_RUN = re.compile(r"[0-9a-f]+")
HEX_LENGTH = 32
HEX_DIGITS = re.compile(r"[0-9a-f]")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, (openers, *_) in KEYWORDS.items():
        for word in openers:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the 30 before them in base 62."""
    body, rest = token[4:-6], zlib.crc32(token[4:-6].encode())
    digits = ""
    while rest:
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return len(body) == 30 and digits.rjust(6, "0") == token[-6:]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, end exclusive, by start and then by kind."""
    lower = text.encode("utf-8", "replace").lower().decode()  # ASCII letters only, so positions stay
    found, ends = [], dict.fromkeys(KEYWORDS, 0)
    hits = sorted((end - size + 1, kind) for end, (kind, size) in automaton().iter(lower))
    for start, kind in hits:
        if start < ends[kind]:
            continue
        _, pattern, group, least = KEYWORDS[kind]
        match = pattern.match(text, start)
        if match:
            ends[kind] = match.end()
            if len(match[group]) >= least and (kind in BASE_KINDS or checksum_holds(match[0])):
                found.append((start, match.end(), kind))
    end = 0
    for probe in HEX_DIGITS.finditer(text[HEX_LENGTH - 1::HEX_LENGTH]):
        at = probe.start() * HEX_LENGTH + HEX_LENGTH - 1
        if at >= end:
            start = at
            while start > end and HEX_DIGITS.match(text, start - 1):
                start -= 1
            end = HEX_RUN.match(text, start).end()
            if end - start >= HEX_LENGTH:
                found.append((start, end, "hex"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))



def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``secrets``, an array of ``(start, end, kind, value)``.

    Looks at whole texts. NULL and empty texts have an empty array; repeated rows each get a row."""
    def scan(batches):
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": k, "value": t[a:b]} for a, b, k in find_secrets(t)]
                     for t in batch["text"].fillna("")]
            yield pd.DataFrame({"id": batch["id"], "secrets": pd.Series(spans, dtype=object, index=batch.index)})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInPandas(
        scan, f"id {kind}, secrets array<struct<start:long,end:long,kind:string,value:string>>"
    ).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    def text_of(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    found = secret_spans(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(text_of(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), text_of(F.col("secrets")).alias("spans"))
