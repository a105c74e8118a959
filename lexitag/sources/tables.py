"""Declared schemas of the raw sources and the sentence tables, and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable from run to run and
lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_STRS = T.ArrayType(T.StringType())
_VEC = T.ArrayType(T.FloatType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ROLE_COLUMNS = ("agent", "lemma", "theme", "goal", "beneficiary", "entities_related_to_lemma")

SENTENCE_FIELDS = (
    ("source_id", _S), ("source", _S), ("createdatetime", _TS), ("person_id", T.LongType()),
    ("type", _S), ("sentence_text", _S), ("sentence_pos", T.IntegerType()),
)
ENRICHED_FIELDS = SENTENCE_FIELDS + (
    ("sentiment", _S), ("intent_type", _S), ("intent_score", T.FloatType()),
) + tuple((c, _STRS) for c in ROLE_COLUMNS) + (("embedding", _VEC),)
TAGGED_FIELDS = ENRICHED_FIELDS + (("topics", _STRS),)

TOKEN = _struct(("i", T.IntegerType()), ("text", _S), ("lemma", _S), ("pos", _S), ("dep", _S),
                ("head", T.IntegerType()), ("is_punct", T.BooleanType()))

SCHEMAS: dict[str, T.StructType] = {
    "contact_directory": _struct(("person_id", T.LongType()), ("email", _S), ("school_email", _S),
                                 ("default_email", _S), ("business_email", _S), ("home_email", _S),
                                 ("alt_email", _S)),
    "email_messages": _struct(("id", _S), ("created_date", _TS), ("html_body", _S),
                              ("incoming", T.IntegerType()), ("from_address", _S), ("to_address", _S)),
    "enrollment_notes": _struct(("id", _S), ("created_at", _TS), ("last_modified", _TS),
                                ("person_ref", _S), ("discuss_notes", _S)),
    "mentor_notes": _struct(("id", _S), ("created_at", _TS), ("person_ref", _S), ("note_type", _S),
                            ("note_text", _S)),
    "topic_rulesets": _struct(("id", _S), ("owner_id", _S), ("name", _S), ("last_update", _TS),
                              ("expression", _S), ("schema_version", _S), ("is_active", T.BooleanType())),
    "query_embeddings": _struct(("query_text", _S), ("embedding", _VEC)),
    "word_embeddings": _struct(("word", _S), ("embedding", _VEC)),
    "sentence_history": _struct(*TAGGED_FIELDS),
    "sentence_batch": _struct(*ENRICHED_FIELDS),
    "parsed_tokens": _struct(("source_id", _S), ("source", _S), ("sentence_pos", T.IntegerType()),
                             ("tokens", T.ArrayType(TOKEN))),
    "history_tokens": _struct(("source_id", _S), ("source", _S), ("sentence_pos", T.IntegerType()),
                              ("tokens", T.ArrayType(TOKEN))),
    "labelled_sentences": _struct(("id", _S), ("intent_type", _S), ("sentence_text", _S)),
    "intent_scores": _struct(("id", _S), ("label", _S), ("logits", T.ArrayType(T.DoubleType()))),
}

SENTENCES_SCHEMA = _struct(*SENTENCE_FIELDS)
ENRICHED_SCHEMA = _struct(*ENRICHED_FIELDS)
TAGGED_SCHEMA = _struct(*TAGGED_FIELDS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` (for a missing history, for instance)."""
    return spark.createDataFrame([], schema)


def scan_project(spark: SparkSession, tables_dir: str, name: str, renames: dict[str, str]) -> DataFrame:
    """Read table ``name`` keeping only the columns in ``renames``, renamed to their values.

    Only the selected columns are read from Parquet.
    """
    from pyspark.sql import functions as F
    return read_table(spark, tables_dir, name).select(*[F.col(src).alias(dst) for src, dst in renames.items()])
