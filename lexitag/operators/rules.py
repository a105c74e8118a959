"""Rule trees: validation and compilation to one boolean Column over a sentence row.

A tree is a group ``{"condition": "AND"|"OR", "not": bool, "rules": [...]}`` whose rules are
groups or leaves told apart by ``id``. Every leaf except Similarity becomes a built-in Spark
expression inside whole-stage code generation; Similarity scores come from the batched vector
kernel (one matrix product per Arrow batch) or, with ``backend="jvm"``, from higher-order array
functions. Values always enter the plan as literals, never as spliced SQL text. Evaluation is
SQL three-valued logic: a leaf on a NULL value is unknown and stays unknown through AND, OR and
NOT; a filter keeps only rows where the root is true.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitag.functions.shipping import ship_by_value
from lexitag.functions.vectors import batch_dot, dot_literal
from lexitag.operators.window import midnight

ship_by_value(__name__)

# Display label of each source as written in rules, and the tag stored in the sentence tables.
SOURCE_TAGS = {"mentor note": "MENTOR", "enrollment note": "ENROLLMENT", "email": "EMAIL"}
# Sentiment labels, from most negative to most positive.
SENTIMENTS = ("very negative", "negative", "neutral", "positive", "very positive")
# Intent labels in classifier label-id order.
INTENTS = ("statement", "request", "action-request", "information-request", "yes-no-question")

LEAF_OPERATORS = {
    "Source": ("in", "not_in"), "Sentiment": ("in", "not_in"), "Intent": ("in", "not_in"),
    "Lemma": ("in", "not_in"), "Regex": ("match", "not_match"), "Date": ("after", "before"),
    "Similarity": ("greater", "less"),
}
TOPIC_NAME = re.compile(r"[A-Z_]{8,}")


class RuleError(ValueError):
    """A rule tree or topic that cannot be evaluated."""


def parse_tree(expression: str | Mapping) -> dict:
    if isinstance(expression, Mapping):
        return dict(expression)
    try:
        tree = json.loads(expression)
    except (TypeError, ValueError) as exc:
        raise RuleError(f"expression is not JSON: {exc}") from None
    if not isinstance(tree, dict):
        raise RuleError("expression root is not a group")
    return tree


def lemma_terms(value: Any) -> list[str]:
    """Comma-separated terms, each trimmed, empty ones dropped."""
    if not isinstance(value, str):
        raise RuleError("Lemma value must be a comma-separated string")
    terms = [t.strip() for t in value.split(",")]
    return [t for t in terms if t]


def _similarity_fields(leaf: Mapping) -> Mapping:
    """The object with a Similarity leaf's text and threshold: packed as JSON in ``value``, else the leaf itself."""
    packed = leaf.get("value")
    try:
        packed = json.loads(packed) if isinstance(packed, str) else packed
    except (ValueError, RecursionError):
        packed = None
    return packed if isinstance(packed, Mapping) and isinstance(packed.get("text"), str) else leaf


def similarity_text(leaf: Mapping) -> str | None:
    """The text of a Similarity leaf, whatever its threshold."""
    text = _similarity_fields(leaf).get("text")
    return text if isinstance(text, str) else None


def similarity_params(leaf: Mapping) -> tuple[str, float]:
    """(text, threshold) from the JSON text packed in ``value``, which wins, or from the flat form."""
    text, threshold = similarity_text(leaf), _similarity_fields(leaf).get("threshold")
    if not text:
        raise RuleError("Similarity needs a text")
    if isinstance(threshold, bool):
        raise RuleError("Similarity threshold must be a number")
    try:
        value = float(threshold)
    except (TypeError, ValueError):
        raise RuleError("Similarity threshold must be a number") from None
    if not -1.0 <= value <= 1.0:
        raise RuleError("Similarity threshold must lie in [-1, 1]")
    return text, value


def similarity_texts(tree: Mapping) -> set[str]:
    """All Similarity texts a tree refers to (for loading their vectors)."""
    out: set[str] = set()

    def walk(node):
        if not isinstance(node, Mapping):
            return
        if node.get("id") == "Similarity" and similarity_text(node) is not None:
            out.add(similarity_text(node))
        children = node.get("rules")
        for child in children if isinstance(children, list) else []:
            walk(child)

    walk(tree)
    return out


def rule_texts(expression: Column | str) -> Column:
    """All Similarity texts in a column of saved rule trees. What is no JSON, or has no text, gives none."""
    def texts(values: pd.Series) -> pd.Series:
        found = []
        for value in values:
            try:
                # half of a surrogate pair is no text that a table could hold
                found.append(sorted({t.encode(errors="replace").decode() for t in similarity_texts(json.loads(value))}))
            except (TypeError, ValueError, RecursionError):
                found.append([])
        return pd.Series(found, dtype=object)

    return F.pandas_udf(texts, "array<string>")(expression)


def _check_list(leaf: Mapping, vocabulary: Sequence[str]) -> list[str]:
    values = leaf.get("value")
    if not isinstance(values, list) or not values:
        raise RuleError(f"{leaf.get('id')} needs a non-empty list of values")
    for v in values:
        if v not in vocabulary:
            raise RuleError(f"{leaf.get('id')} value {v!r} is not one of {list(vocabulary)}")
    return values


def _regex_compiles(pattern: str) -> bool:
    """Check a pattern in Java's dialect when a JVM is reachable, else with Python's."""
    try:
        from pyspark import SparkContext
        sc = SparkContext._active_spark_context
        if sc is not None and sc._jvm is not None:
            try:
                sc._jvm.java.util.regex.Pattern.compile(pattern)
                return True
            except Exception:
                return False
    except ImportError:
        pass
    try:
        re.compile(pattern)
        return True
    except re.error:
        return False


def validate_tree(tree: Any, known_texts: set[str] | None = None) -> None:
    """Raise RuleError describing the first problem found in ``tree``."""
    if not isinstance(tree, Mapping) or "id" in tree:
        raise RuleError("root must be a group")

    def walk(node, path):
        if not isinstance(node, Mapping):
            raise RuleError(f"{path}: rule must be an object")
        if "id" not in node:
            if node.get("condition") not in ("AND", "OR"):
                raise RuleError(f"{path}: group condition must be AND or OR")
            if not isinstance(node.get("not"), bool):
                raise RuleError(f"{path}: group needs a boolean 'not'")
            rules = node.get("rules")
            if not isinstance(rules, list) or not rules:
                raise RuleError(f"{path}: group has no rules")
            for i, child in enumerate(rules):
                walk(child, f"{path}.rules[{i}]")
            return
        kind = node.get("id")
        if not isinstance(kind, str) or kind not in LEAF_OPERATORS:
            raise RuleError(f"{path}: unknown rule id {kind!r}")
        if node.get("operator") not in LEAF_OPERATORS[kind]:
            raise RuleError(f"{path}: operator {node.get('operator')!r} not allowed for {kind}")
        if kind == "Source":
            _check_list(node, tuple(SOURCE_TAGS))
        elif kind == "Sentiment":
            _check_list(node, SENTIMENTS)
        elif kind == "Intent":
            _check_list(node, INTENTS)
        elif kind == "Lemma":
            if not lemma_terms(node.get("value")):
                raise RuleError(f"{path}: Lemma has no terms")
        elif kind == "Regex":
            pattern = node.get("value")
            if not isinstance(pattern, str) or not _regex_compiles(pattern):
                raise RuleError(f"{path}: Regex does not compile")
        elif kind == "Date":
            try:
                dt.date.fromisoformat(str(node.get("value")))
            except ValueError:
                raise RuleError(f"{path}: Date is not an ISO date") from None
        elif kind == "Similarity":
            text, _ = similarity_params(node)
            if known_texts is not None and text not in known_texts:
                raise RuleError(f"{path}: no query vector for Similarity text {text!r}")

    walk(tree, "root")


def validate_topic_name(name: Any) -> None:
    if not isinstance(name, str) or not TOPIC_NAME.fullmatch(name):
        raise RuleError("topic name must be 8 or more upper-case letters or '_'")


def topic_problem(name: Any, expression: Any, known_texts: set[str] | None = None) -> str | None:
    """None when the topic is valid, else the reason."""
    try:
        validate_topic_name(name)
        validate_tree(parse_tree(expression), known_texts)
    except RuleError as exc:
        return str(exc)
    except (TypeError, ValueError, AttributeError, RecursionError) as exc:
        return f"rule tree has an unexpected form: {exc}"
    return None


SimilarityScore = Callable[[str], Column]


def vector_scorer(vectors: Mapping[str, Sequence[float]], column: str = "embedding",
                  backend: str = "arrow") -> SimilarityScore:
    """Score = dot product of the sentence vector with the query text's vector, in double.

    ``backend="arrow"`` scores Arrow batches with one matrix product (measured about twice as fast
    as the interpreted array fold on 384-dimension vectors); ``"jvm"`` keeps the whole rule in
    built-in expressions. A NULL vector gives an unknown score on both; NaN elements are unknown on
    the Arrow path.
    """
    dims = {len(v) for v in vectors.values()}
    if len(dims) > 1:
        raise RuleError("query vectors differ in dimension")
    for text, vec in vectors.items():
        if not any(float(x) != 0.0 for x in vec):
            raise RuleError(f"query vector of {text!r} is zero")
    if backend not in ("arrow", "jvm"):
        raise ValueError("backend must be 'arrow' or 'jvm'")

    def score(text: str) -> Column:
        if text not in vectors:
            raise RuleError(f"no query vector for Similarity text {text!r}")
        if backend == "jvm":
            return dot_literal(F.col(column), vectors[text])
        return F.get(batch_dot(F.col(column), [vectors[text]]), 0)

    return score


def compile_leaf(node: Mapping, similarity: SimilarityScore | None = None) -> Column:
    """The condition of one valid leaf, with its own operator."""
    kind, op = node["id"], node["operator"]
    if kind == "Source":
        cond = F.col("source").isin([SOURCE_TAGS[v] for v in node["value"]])
    elif kind == "Sentiment":
        cond = F.col("sentiment").isin(list(node["value"]))
    elif kind == "Intent":
        cond = F.col("intent_type").isin(list(node["value"]))
    elif kind == "Lemma":
        terms = F.array(*[F.lit(t) for t in lemma_terms(node["value"])])
        cond = F.exists(F.col("lemma"), lambda x: F.coalesce(F.array_contains(terms, x), F.lit(False)))
    elif kind == "Regex":
        cond = F.col("sentence_text").rlike(node["value"])
    elif kind == "Date":
        day = dt.date.fromisoformat(str(node["value"]))
        ts = midnight(day)
        return F.col("createdatetime") > ts if op == "after" else F.col("createdatetime") < ts
    else:
        if similarity is None:
            raise RuleError("a Similarity rule needs query vectors")
        text, threshold = similarity_params(node)
        score = similarity(text)
        return score > F.lit(threshold) if op == "greater" else score < F.lit(threshold)
    return ~cond if op in ("not_in", "not_match") else cond


def leaves_of(tree: Mapping, path: tuple[int, ...] = ()) -> Iterator[tuple[tuple[int, ...], Mapping]]:
    """Every leaf of a valid tree, with the positions in ``rules`` that lead to it."""
    for place, node in enumerate(tree["rules"]):
        if "id" in node:
            yield (*path, place), node
        else:
            yield from leaves_of(node, (*path, place))


def compile_rule(tree: str | Mapping, similarity: SimilarityScore | None = None, validate: bool = True,
                 leaf: Callable[[Mapping], Column] | None = None) -> Column:
    """Compile a rule tree into a boolean Column over one enriched sentence row.

    ``leaf`` gives the condition of a leaf; by default it is compiled here.
    """
    tree = parse_tree(tree)
    if validate:
        validate_tree(tree)
    leaf = leaf or (lambda node: compile_leaf(node, similarity))

    def walk(node) -> Column:
        if "id" in node:
            return leaf(node)
        parts = [walk(child) for child in node["rules"]]
        combined = parts[0]
        for part in parts[1:]:
            combined = (combined & part) if node["condition"] == "AND" else (combined | part)
        return ~combined if node["not"] else combined

    return walk(tree)


def implied_filter(tree: str | Mapping, month_col: str = "created_month", source_col: str = "source") -> Column | None:
    """A condition every row matching ``tree`` satisfies, on the source and creation-month columns.

    Filtering a month-partitioned table with it lets Spark skip whole partitions before the rule
    is evaluated; it never removes a match. Built from Source leaves and Date leaves under AND
    and OR groups; negated groups and other leaves add no condition. None when nothing is implied.
    """
    tree = parse_tree(tree)

    def month_start(value) -> Column:
        day = dt.date.fromisoformat(str(value))
        return F.lit(day.replace(day=1))

    def walk(node) -> Column | None:
        if "id" in node:
            kind, op = node.get("id"), node.get("operator")
            if kind == "Source":
                tags = [SOURCE_TAGS[v] for v in node["value"]]
                return F.col(source_col).isin(tags) if op == "in" else ~F.col(source_col).isin(tags)
            if kind == "Date":
                bound = month_start(node["value"])
                return F.col(month_col) >= bound if op == "after" else F.col(month_col) <= bound
            return None
        if node.get("not"):
            return None
        parts = [walk(child) for child in node.get("rules", [])]
        if node.get("condition") == "AND":
            known = [p for p in parts if p is not None]
            if not known:
                return None
            out = known[0]
            for p in known[1:]:
                out = out & p
            return out
        if not parts or any(p is None for p in parts):
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out

    return walk(tree)
