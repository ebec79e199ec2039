"""Lines that many documents share, such as menus, notices and pasted passages.

Every line gets a key: the line without white space at its ends and with A-Z in
lower case.  Long keys are hashed and the documents that hold each one are counted.
A line whose key stands in too many documents is dropped everywhere except in the
document with the largest ``doc_id`` that holds it.  The other lines are put back
together in their order.

Only hashes and positions of lines are counted and joined, partly on the map side,
so a line that every document holds costs no more than any other.  Each row counts
as one document.  A null text is one empty line, and a row without id only keeps a
repeated line if no row with an id has it.  Rows that repeat an id and a text keep
and lose the same lines.  Very long texts are cut at their positions in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.llm.common import ascii_lower, staged
from qsoline.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The text cut at every line feed; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _document_key() -> list[Column]:
    """Two hashes that name a document by its id and text, the same on every read."""
    return [F.xxhash64(F.lit(i), "doc_id", "text").alias(f"doc_{i}") for i in (1, 2)]


def repeated_line_positions(docs: DataFrame, min_chars: int = MIN_CHARS,
                            min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document that loses lines: ``doc_1, doc_2`` and their ``positions``, ascending from 1."""
    document = ["doc_1", "doc_2"]

    def digest(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_chars, F.md5(key.cast("binary")))

    # short lines are null, so that the rest keep their positions
    lines = staged(docs.select("doc_id", *_document_key(), F.transform(text_lines(F.col("text")), digest).alias("lines"))
                   .where(F.exists("lines", lambda line: line.isNotNull())), "line_dedup")
    holder = F.struct("doc_id", *document)
    repeated = (lines.select(holder.alias("holder"), F.explode(F.array_distinct("lines")).alias("line"))
                .where(F.col("line").isNotNull()).groupBy("line")
                .agg(F.count(F.lit(1)).alias("documents"), F.max("holder").alias("last"))
                .where(F.col("documents") >= min_documents).select("line", "last"))
    placed = (lines.select(holder.alias("holder"), F.posexplode("lines").alias("position", "line"))
              .where(F.col("line").isNotNull()))
    return (placed.join(repeated, "line").where(F.col("holder") != F.col("last"))
            .groupBy("holder.doc_1", "holder.doc_2")
            .agg(F.array_sort(F.collect_set(F.col("position") + 1)).alias("positions")))


def _without(lines: Column, positions: Column) -> Column:
    """``lines`` without those at ``positions``: the stretches between them, joined."""
    before = F.concat(F.array(F.lit(0)), positions)
    after = F.concat(positions, F.array(F.size(lines) + 1))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 1, b - a - 1)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` cleaned of repeated lines, as a struct ``doc``, with ``n_lines`` and ``n_dropped``.

    Lines with a key of at least ``min_chars`` characters that stands in at least
    ``min_documents`` documents are dropped from all but one of them.  A null text stays null.
    """
    dropped = repeated_line_positions(docs, min_chars, min_documents)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *_document_key())
    found = rows.join(dropped, ["doc_1", "doc_2"], "left")
    lines = text_lines(F.col("doc.text"))
    kept = F.when(F.col("positions").isNull(), F.col("doc.text")).otherwise(
        F.array_join(_without(lines, F.col("positions")), "\n"))
    return found.select(F.col("doc").withField("text", kept).alias("doc"), F.size(lines).cast("bigint").alias("n_lines"),
                        F.coalesce(F.size("positions"), F.lit(0)).cast("bigint").alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them other documents repeat, and a digest of the rest."""
    cleaned = drop_repeated_lines(read_table(spark, root, "documents"))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped",
                          F.sha2(text.cast("binary"), 256).alias("kept_sha256"))


# What document_lines returns, as SQL over the documents table.
DOCUMENT_LINES_SQL = r"""
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM d),
k AS (SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
r AS (SELECT key, max(doc_id) AS last FROM k WHERE length(key) >= 40
      GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
m AS (SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.last AS gone FROM k LEFT JOIN r USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
