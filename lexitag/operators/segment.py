"""Segmentation: cleaned text to ordered fragments, fragments to merged sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.functions.text import DEFAULT_BOUNDARY, clean_html, merge_fragments, split_fragments


def sentence_fragments(df: DataFrame, id_col: str, text_col: str,
                       boundary: str = DEFAULT_BOUNDARY) -> DataFrame:
    """One row per fragment: ``id_col, frag_pos, fragment``. NULL or blank text gives no rows."""
    return df.select(F.col(id_col), F.posexplode(split_fragments(F.col(text_col), boundary))
                     .alias("frag_pos", "fragment"))


def merged_sentences(df: DataFrame, text_col: str, min_words: int = 11,
                     boundary: str = DEFAULT_BOUNDARY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split and merge each row's text, one output row per sentence with a dense 0-based position.

    The fold runs per row inside the JVM, so no shuffle is needed: a document never leaves the
    task that read it.
    """
    merged = merge_fragments(split_fragments(F.col(text_col), boundary), min_words)
    return df.select(*keep, F.posexplode(merged).alias("sentence_pos", "sentence_text"))


def message_sentences(messages: DataFrame, min_words: int = 11,
                      boundary: str = DEFAULT_BOUNDARY) -> DataFrame:
    """The sentences table: every message cut into merged sentences with positions."""
    keep = ("source_id", "source", "createdatetime", "person_id", "type")
    out = merged_sentences(messages, "data", min_words, boundary, keep)
    return out.select(*keep, "sentence_text", F.col("sentence_pos").cast("int"))


def clean_notes(notes: DataFrame, id_col: str = "id", text_col: str = "note_text") -> DataFrame:
    return notes.select(F.col(id_col), clean_html(F.col(text_col)).alias("text"))
