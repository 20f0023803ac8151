"""Drop lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.frames import lower_ascii, read_documents, without

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text: Column, min_chars: int) -> Column:
    """A hash for each line of ``text``, in order; null for lines too short to be dropped."""
    def key(line: Column) -> Column:
        stripped = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.char_length(stripped) >= min_chars, F.xxhash64(stripped))
    return F.transform(F.split(lower_ascii(text), "\n"), key)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    A key is the line without surrounding white space and with A-Z lower-cased; keys under
    ``min_chars`` code points never count. The other lines stay in order, joined by a line
    feed. Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of those
    names; all other columns stay.

    Each row is a document, repeated rows and ids too. A null or empty text is one empty
    line. A document that loses all lines keeps an empty text. Null ids are allowed.

    Only hashes are shuffled to count lines; each document is told which of its own lines
    are common, and texts move once, to meet that list.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = docs.select(F.col(id_col).alias("id"),
                       F.explode(F.array_compact(F.array_distinct(_line_keys(text, min_chars)))).alias("key"))
    common = keys.groupBy("key").count().where(F.col("count") >= min_docs).select("key")
    found = (keys.join(common, "key", "left_semi")
             .groupBy(F.col("id").alias("__id")).agg(F.collect_set("key").alias("__common")))

    lines = F.split(text, "\n")
    marked = F.arrays_zip(lines.alias("line"), _line_keys(text, min_chars).alias("key"))
    stay = F.transform(F.filter(marked, lambda x: x["key"].isNull() | ~F.array_contains(F.col("__common"), x["key"])),
                       lambda x: x["line"])
    kept = F.when(F.col("__common").isNull(), lines).otherwise(stay)
    joined = docs.join(found, docs[id_col].eqNullSafe(found["__id"]), "left")
    joined = joined.select(*without(docs, text_col, "n_lines", "n_dropped"),
                           F.size(lines).alias("n_all"), kept.alias("__kept"))
    columns = [F.array_join("__kept", "\n").alias(c) if c == text_col else joined[c]
               for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.col("n_all").cast("long").alias("n_lines"),
                         (F.col("n_all") - F.size("__kept")).cast("long").alias("n_dropped"))


def common_line_removal(spark: SparkSession, path: str) -> DataFrame:
    """Per document: lines, lines dropped as common to ten documents, hash of what stays."""
    kept = drop_common_lines(read_documents(spark, path).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result in plain SQL over a view ``documents``.
COMMON_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (c.key IS NULL), '')) AS kept_sha256
FROM keyed k LEFT JOIN common c ON k.key = c.key
GROUP BY doc_id
"""
