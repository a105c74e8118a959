"""Text cleaning and segmentation as Column expressions.

Everything here runs inside the JVM except HTML character-reference decoding, which Spark has no
built-in for; that one step is an Arrow UDF over the standard library's HTML5 decoder, which
returns values without an ampersand unchanged.
"""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.functions.shipping import ship_by_value
from lexitag.functions.vectors import BLOCK_ROWS

ship_by_value(__name__)

# A tag is a span from '<' to the next '>'.
TAG_PATTERN = r"<[^>]*>"
# Runs of Unicode white space (Java's UNICODE_CHARACTER_CLASS makes \s the White_Space property,
# which includes the no-break space that &nbsp; decodes to).
WHITESPACE_RUN = r"(?U)\s+"
# A word is a maximal run of non-white-space characters.
WORD_PATTERN = r"(?U)\S+"
# Default sentence boundary: a maximal run of end punctuation followed by white space or the end.
DEFAULT_BOUNDARY = r"(?U)[.!?]+(?=\s|\z)"
# What is stripped from the end of a merged sentence.
TRAILING_DOTS = r"[. ]+\z"


def _unescape_one(value):
    if value is None or "&" not in value:
        return value
    return html.unescape(value)


@F.arrow_udf(T.StringType())
def unescape_html(values: pa.Array) -> pa.Array:
    """Decode HTML character references by HTML5 rules (named, decimal and hex)."""
    blocks = [pa.array([_unescape_one(value) for value in values.slice(start, BLOCK_ROWS).to_pylist()], values.type)
              for start in range(0, len(values), BLOCK_ROWS)]
    return pa.concat_arrays(blocks) if blocks else values


def strip_tags(col: Column) -> Column:
    """Replace every tag with one space."""
    return F.regexp_replace(col, TAG_PATTERN, " ")


def collapse_whitespace(col: Column) -> Column:
    """Turn each run of white space into one space and trim both ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def clean_html(col: Column) -> Column:
    """Tags to spaces, then entity decoding, then white-space collapsing. NULL stays NULL."""
    return collapse_whitespace(unescape_html(strip_tags(col)))


def word_count(col: Column) -> Column:
    """Number of maximal non-white-space runs (0 for an empty string)."""
    return F.regexp_count(col, F.lit(WORD_PATTERN))


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def split_fragments(col: Column, boundary: str = DEFAULT_BOUNDARY) -> Column:
    """Cut text at boundaries (dropped), trim the pieces and drop empty ones.

    Returns ``array<string>``; NULL text gives NULL.
    """
    pieces = F.split(col, boundary, -1)
    return F.filter(F.transform(pieces, trim_unicode), lambda p: p != F.lit(""))


def merge_fragments(frags: Column, min_words: int = 11) -> Column:
    """Greedily join fragments into sentences of at least ``min_words`` words.

    A fold over the fragments keeps the closed groups, the open group's text and its word count.
    A group closes once it reaches ``min_words``; a short leftover at the end is appended to the
    previous group, or kept when it is the only one. Group text is the fragments joined by
    '. ' with trailing dots and spaces removed.
    """
    def rstrip(c):
        return F.regexp_replace(c, TRAILING_DOTS, "")

    init = F.struct(F.array().cast("array<string>").alias("g"), F.lit(None).cast("string").alias("c"),
                    F.lit(0).alias("n"))

    def step(state, frag):
        text = F.when(state["c"].isNull(), frag).otherwise(F.concat(state["c"], F.lit(". "), frag))
        count = state["n"] + word_count(frag)
        closed = count >= F.lit(min_words)
        return F.struct(
            F.when(closed, F.concat(state["g"], F.array(rstrip(text)))).otherwise(state["g"]).alias("g"),
            F.when(closed, F.lit(None).cast("string")).otherwise(text).alias("c"),
            F.when(closed, F.lit(0)).otherwise(count).alias("n"),
        )

    def finish(state):
        groups, rest = state["g"], state["c"]
        n = F.size(groups)
        merged_last = F.concat(F.element_at(groups, -1), F.lit(". "), rstrip(rest))
        return (F.when(rest.isNull(), groups)
                .when(n == 0, F.array(rstrip(rest)))
                .otherwise(F.concat(F.slice(groups, 1, n - 1), F.array(merged_last))))

    return F.aggregate(frags, init, step, finish)
