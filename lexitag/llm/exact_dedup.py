"""Exact deduplication with compressed radix tries that own each distinct text.

Texts are compared as whole byte strings, not only by hash. It takes two rounds. In the first, each
task inserts the texts it reads into a trie, so a text with thousands of copies leaves a task once,
with the list of its copies. In the second, these texts are dealt out by length and content hash, and
each partition merges them in a trie again. A trie that outgrows its memory hands out its largest
subtrees and forgets them. The second round merges what the first handed out twice; its own rows come in
order, so it only hands out texts whose copies have all arrived.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm.batches import slices
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Space, tab, line feed, vertical tab, form feed and carriage return: ignored when texts are compared.
BLANKS = b" \t\n\x0b\f\r"
#: Bytes of memory that one task's trie may take before it hands out subtrees.
TRIE_BYTES = 128_000_000
#: Memory of a node without its text, of an owner record, and of each id in it, rounded up.
NODE_BYTES, OWNER_BYTES, ID_BYTES = 420, 420, 48


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low:high] != b[low:high] else high


class Node:
    """A stretch of bytes, the nodes that continue it by first byte, and the owner of the text that ends here."""

    __slots__ = ("label", "next", "owner")

    def __init__(self, label: bytes, owner=None):
        self.label, self.next, self.owner = label, {}, owner


class Trie:
    """A compressed radix trie over byte strings; each terminal node stores one mutable owner record.

    ``size`` estimates the memory in use, with that of nodes, records and ids.
    """

    def __init__(self):
        self.root = Node(b"")
        self.size = 0

    def find(self, text: bytes) -> Owner:
        """The owner record of ``text``, a new one when the text is not there yet."""
        node, at = self.root, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                child = node.next[text[at]] = Node(text[at:])
                self.size += NODE_BYTES + len(child.label)
                node, at = child, len(text)
                continue
            if text.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            shared = _common(child.label, text[at:at + len(child.label)])
            upper = Node(child.label[:shared])
            child.label = child.label[shared:]
            upper.next[child.label[0]] = child
            node.next[text[at]] = upper
            self.size += NODE_BYTES
            node, at = upper, at + shared
        if node.owner is None:
            node.owner = Owner()
            self.size += OWNER_BYTES
        return node.owner

    @staticmethod
    def texts(node: Node, before: bytes = b"") -> Iterator[tuple[bytes, Owner]]:
        """All texts below ``node`` with their owners."""
        stack = [(node, before + node.label)]
        while stack:
            node, text = stack.pop()
            if node.owner is not None:
                yield text, node.owner
            stack += [(child, text + child.label) for child in node.next.values()]

    def take_largest(self, limit: int) -> Iterator[tuple[bytes, Owner]]:
        """Remove and return the largest subtrees, until at most ``limit`` bytes are in use."""
        def weight(node: Node) -> int:
            total, stack = 0, [node]
            while stack:
                node = stack.pop()
                total += NODE_BYTES + len(node.label) + _weight(node.owner)
                stack += node.next.values()
            return total
        weights = {first: weight(child) for first, child in self.root.next.items()}
        weights[None] = _weight(self.root.owner)  # the empty text, which may have many copies
        for first in sorted(weights, key=weights.get, reverse=True):
            if self.size <= limit:
                break
            self.size -= weights[first]
            if first is not None:
                yield from self.texts(self.root.next.pop(first))
            elif self.root.owner is not None:
                owner, self.root.owner = self.root.owner, None
                yield b"", owner

    def take_all(self) -> Iterator[tuple[bytes, Owner]]:
        root, self.root, self.size = self.root, Node(b""), 0
        return self.texts(root)


class Owner:
    """The copies of one text met so far, and the best of them: most characters, then smallest id."""

    __slots__ = ("ids", "best", "copies")

    def __init__(self):
        self.ids, self.best, self.copies = [], None, 0

    def add(self, length: int, doc_id: int | None, copies: int = 1) -> None:
        rank = (-length, doc_id is None, doc_id)
        if self.best is None or rank < self.best:
            self.best = rank
        self.copies += copies


def _weight(owner: Owner | None) -> int:
    return 0 if owner is None else OWNER_BYTES + ID_BYTES * len(owner.ids)


FIRST_ROUND = pa.schema([("digest", pa.string()), ("text", pa.binary()), ("bytes", pa.int64()), ("length", pa.int64()),
                         ("doc", pa.int64()), ("ids", pa.list_(pa.int64()))])
SECOND_ROUND = pa.schema([("digest", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text that this task read, with the ids of its copies."""
    trie = Trie()

    def rows(found: Iterator[tuple[bytes, Owner]]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for text, owner in found:
            out.append((hashlib.sha256(text).hexdigest(), text, len(text), -owner.best[0], owner.best[2], owner.ids))
            size += len(text) + 8 * len(owner.ids)
            if size > 4_000_000:
                yield _batch(out, FIRST_ROUND)
                out, size = [], 0
        if out:
            yield _batch(out, FIRST_ROUND)

    for batch in batches:
        for part in slices(batch, ["text"]):
            for doc_id, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
                text = text or ""
                owner = trie.find(text.encode().translate(None, BLANKS))
                owner.add(len(text), doc_id)
                owner.ids.append(doc_id)
                trie.size += ID_BYTES
            if trie.size > TRIE_BYTES:
                yield from rows(trie.take_largest(TRIE_BYTES // 2))
    yield from rows(trie.take_all())


def _second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the owners of equal texts in one trie per partition.

    Rows come ordered by length and hash, so equal texts follow each other: when the hash changes, every text in the
    trie is complete, and subtrees can be handed out for good.
    """
    trie, current = Trie(), None

    def rows(found: Iterator[tuple[bytes, Owner]]) -> Iterator[pa.RecordBatch]:
        owners = ((owner.ids[0], owner.best[2], owner.copies) for _, owner in found)
        while out := list(islice(owners, 5000)):
            yield _batch(out, SECOND_ROUND)

    for batch in batches:
        for part in slices(batch, ["text"]):
            columns = [part.column(c).to_pylist() for c in ("digest", "text", "length", "doc", "copies")]
            for digest, text, length, doc_id, copies in zip(*columns):
                if digest != current and trie.size > TRIE_BYTES:
                    yield from rows(trie.take_largest(TRIE_BYTES // 2))
                current = digest
                owner = trie.find(text)
                owner.ids = [digest]
                owner.add(length, doc_id, copies)
    yield from rows(trie.take_all())


def exact_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``df``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without blanks (space, tab, line and page breaks); a missing
    text is empty. Of equal texts, the row whose original text has the most characters stays, then the
    one with the smallest id; a row without an id stays only if no copy has one. ``text_sha256`` is the
    hash of the text without blanks. Rows that repeat an id are rows like any other, and all rows
    with the id that stays are marked ``kept``. Other columns are not read.
    """
    rows = df.select(df[doc_id].cast("long").alias("doc"), df[text].alias("text"))
    local = stored(rows.mapInArrow(_first_round, "digest string, text binary, bytes long, length long, doc long, "
                                                 "ids array<long>"), "distinct-texts")
    owners = (local.select("digest", "text", "bytes", "length", "doc", F.size("ids").cast("long").alias("copies"))
              .repartition("bytes", "digest").sortWithinPartitions("bytes", "digest")
              .mapInArrow(_second_round, "digest string, keep_id long, group_size long"))
    found = F.explode("ids").alias("doc_id")
    return (local.select("digest", "ids").join(owners, "digest").select(found, "keep_id", "group_size", "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns (see ``exact_duplicates``)."""
    kept = exact_duplicates(df, text, doc_id).where("kept").select(F.col("doc_id").alias("__kept")).distinct()
    return df.join(kept, df[doc_id].eqNullSafe(kept["__kept"]), "left_semi")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same result as document_exact_duplicates, for DuckDB.
DOCUMENT_EXACT_DUPLICATES_SQL = """
WITH docs AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY key) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(key) AS text_sha256
FROM docs WINDOW w AS (PARTITION BY key ORDER BY n DESC, doc_id)
"""
