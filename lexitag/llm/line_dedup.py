"""Remove lines that repeat across documents, such as menus, licence texts and cookie notices.

Each document is exploded into the distinct keys of its lines. Counting documents per hashed key
shuffles one small row per key and task, because counts are combined before the shuffle. Only keys
found in enough documents are joined to the lines, which gives each document the positions it loses. Its other
lines are put together by position. The work grows in line with a document's length, however often its lines repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def key_hash(key: Column) -> Column:
    """128 bits of a key, enough to tell apart the distinct lines of any corpus."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("second"), key).alias("b"))


def drop_repeated_lines(df: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = 20,
                        min_documents: int = 3) -> DataFrame:
    """Replace ``text`` by its kept lines; add ``n_lines`` (before dropping) and ``n_dropped``.

    A line is dropped when its key (see ``line_key``) has at least ``min_length`` characters and
    occurs in at least ``min_documents`` documents, unless this document has the largest
    ``doc_id`` among them; that document keeps every copy it holds. Missing and empty texts have one
    empty line, which stays, so their text becomes empty. Every row counts as a document; rows that
    share an id also share what they lose, and a missing id is smaller than any other. Columns
    already named ``n_lines`` or ``n_dropped`` are replaced; all others pass through.
    """
    def lines(column: Column) -> Column:
        return F.split(F.coalesce(column, F.lit("")), "\n", -1)

    keys = F.transform(lines(df[text]), line_key)
    # distinct texts are found by hashing, distinct structs by comparing all pairs: so drop repeats before hashing keys
    distinct = F.array_distinct(F.filter(keys, lambda key: F.char_length(key) >= min_length))
    # stored, so that the join below can split the rows of a very common line
    repeated = stored(df.select(df[doc_id].alias("doc"), F.explode(F.transform(distinct, key_hash)).alias("key"))
                      .groupBy("key.a", "key.b").agg(F.count(F.lit(1)).alias("documents"), F.max("doc").alias("owner"))
                      .where(F.col("documents") >= min_documents).drop("documents"), "repeated-lines")
    version = F.xxhash64(df[text])  # rows that share an id can have different texts, and so other positions
    # selected first: beside the explode, the hash would be worked out again for every line
    placed = (df.select(df[doc_id].alias("doc"), version.alias("version"), keys.alias("keys"))
              .select("doc", "version", F.posexplode("keys").alias("at", "key"))
              .where(F.char_length("key") >= min_length).select("doc", "version", "at", key_hash(F.col("key")).alias("key"))
              .select("doc", "version", "at", "key.a", "key.b"))
    lost = (placed.join(repeated, ["a", "b"]).where(~F.col("doc").eqNullSafe(F.col("owner")))
            .groupBy(F.col("doc").alias("__doc"), F.col("version").alias("__version")).agg(F.collect_set("at").alias("__lost")))

    joined = df.join(lost, df[doc_id].eqNullSafe(lost["__doc"]) & (version == lost["__version"]), "left")
    positions = F.array_except(F.sequence(F.lit(0), F.size("__all") - 1), "__lost")
    stays = F.transform(positions, lambda at: F.get("__all", at))
    parts = F.when(F.col("__lost").isNull(), F.col("__all")).otherwise(stays)
    others = [c for c in df.columns if c.lower() not in ("n_lines", "n_dropped", text.lower())]
    return (joined.select(*[df[c] for c in others], lines(df[text]).alias("__all"), "__lost")
            .select(*others, F.size("__all").cast("long").alias("n_lines"), parts.alias("__parts"))
            .select(*others, F.array_join("__parts", "\n").alias(text), "n_lines",
                    (F.col("n_lines") - F.size("__parts")).alias("n_dropped")))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document, and a checksum of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.col("text"), 256).alias("kept_sha256"))


#: The same result as document_line_dedup, for DuckDB.
DOCUMENT_LINE_DEDUP_SQL = """
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
exploded AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos FROM docs),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM exploded),
repeated AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT k.doc_id, count(*) AS n_lines,
       count(*) FILTER (r.key IS NOT NULL AND r.owner <> k.doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos)
                       FILTER (r.key IS NULL OR r.owner = k.doc_id), '')) AS kept_sha256
FROM keyed k LEFT JOIN repeated r USING (key) GROUP BY k.doc_id
"""
