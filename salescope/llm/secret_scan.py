"""Find credentials in texts: keyword automaton, anchored patterns, embedded checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from salescope.llm.frames import read_documents, without

#: Assignments of a password or key to a name.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
#: Identifiers of cloud access keys.
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Hexadecimal digests and keys. No keyword goes before them, so this one scans alone.
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that end in a checksum of their own 30 random characters (six base-62 digits).
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
#: Private keys in their text envelope.
PEM = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?:[^-]|-(?!-))*+-----END (?:[A-Z]+ )?PRIVATE KEY-----")

#: Kinds in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "checked", "pem")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "pem": ("-----begin ",),
}


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return kind == "pem" or checksum_holds(match[1], match[2])


PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED, "pem": PEM}


@cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in code points, by start and then kind.

    The automaton finds keywords in one pass; a pattern runs only where one of its own
    keywords begins. Matches of a kind don't overlap: the leftmost wins, and one that is
    then refused (too short, wrong checksum) still uses up its characters.
    """
    if not text:
        return []
    # bytes.lower() changes A-Z alone, so places stay as they are
    plain = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    found, free = [], dict.fromkeys(PATTERNS, 0)
    for last, (kind, length) in _automaton().iter(plain):
        start = last - length + 1
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                found.append((start, kind, match.end()))
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def mask_spans(text: str, spans: list[tuple[int, str, int]], mask: str) -> str:
    """Replace each span; overlapping ones give one mask."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _rows(batches: Iterator[pa.RecordBatch], text_at: int, mask: str | None) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        columns = list(batch.columns)
        found = [find_secrets(t.as_py()) for t in columns[text_at]]
        if mask is not None and any(found):
            columns[text_at] = pa.array([mask_spans(t.as_py(), spans, mask) if spans else t.as_py()
                                         for t, spans in zip(columns[text_at], found, strict=True)], pa.string())
        columns.append(pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in spans] for spans in found], kind))
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "secrets"])


def scan_secrets(docs: DataFrame, text_col: str = "text", mask: str | None = None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to each document.

    Places count code points of the text as it came in, end exclusive. With ``mask``, each
    secret in the text is replaced by it. A null text stays null and has no secrets; repeated
    rows are handled one by one; a column that is already called ``secrets`` is replaced, all
    others stay.
    """
    rows = docs.select(*without(docs, "secrets"))
    at = rows.columns.index(text_col)
    schema = StructType([*rows.schema, StructField("secrets", SPANS)])
    return rows.mapInArrow(lambda batches: _rows(batches, at, mask), schema)


def secret_scan(spark: SparkSession, path: str) -> DataFrame:
    """Per document: secrets of the common kinds, a hash of their places, and all places."""
    found = scan_secrets(read_documents(spark, path).select("doc_id", "text"))
    common = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(common), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
