"""A refresh by month equals a full one and leaves untouched months alone."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from lexitag.operators import topics as T
from lexitag.plans import monthly
from lexitag.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.select(*monthly._COLUMNS).collect()))


@pytest.fixture
def tables(spark, sf0001):
    return [read_table(spark, sf0001, n) for n in ("sentence_history", "sentence_batch", "topic_rulesets", "query_embeddings")]


def test_one_day_leaves_other_months(spark, tables):
    history, batch, catalog, vectors = tables
    view = f"months_{uuid.uuid4().hex}"
    months = monthly.refresh_months(spark, view, batch.limit(0), catalog, vectors, history)
    assert len(months) > 3
    topics = T.checked_active_topics(catalog, vectors)
    assert _rows(spark.table(view)) == _rows(T.refresh_tags(history, batch.limit(0), *topics))
    before = monthly.month_locations(spark, monthly._state(spark, view)["version"])

    old = history.join(batch, ["source", "source_id"], "left_anti").where("sentence_pos = 0").orderBy("createdatetime").first()
    edited = history.where((F.col("source") == old.source) & (F.col("source_id") == old.source_id)).drop("topics").withColumn("sentence_text", F.lit("new text"))
    day = batch.where("to_date(createdatetime) = '2023-06-01'").join(history, ["source", "source_id"], "left_anti").union(edited)
    written = monthly.refresh_months(spark, view, day, catalog, vectors)
    assert written == {dt.date(2023, 6, 1), old.createdatetime.date().replace(day=1)}
    after = monthly.month_locations(spark, monthly._state(spark, view)["version"])
    assert {m for m in after if after[m] != before.get(m)} == written
    assert _rows(spark.table(view)) == _rows(T.refresh_tags(history, day, *topics))

    assert monthly.refresh_months(spark, view, day.limit(0), catalog, vectors) == set()
    fewer = catalog.where(F.col("name") != topics[0][0][0])
    assert monthly.refresh_months(spark, view, day.limit(0), fewer, vectors) == set(after)
    assert _rows(spark.table(view)) == _rows(T.refresh_tags(history, day, *T.checked_active_topics(fewer, vectors)))


def test_documents_move_between_months(spark, tables):
    history, _, catalog, vectors = tables
    view = f"months_{uuid.uuid4().hex}"
    one = history.orderBy("createdatetime", "source", "source_id", "sentence_pos").limit(1)
    monthly.refresh_months(spark, view, one.drop("topics"), catalog, vectors)
    moved = one.drop("topics").withColumn("createdatetime", F.lit(None).cast("timestamp_ntz"))
    assert monthly.refresh_months(spark, view, moved, catalog, vectors) == {monthly.NO_MONTH}
    assert [(r.createdatetime, r.created_month) for r in spark.table(view).collect()] == [(None, monthly.NO_MONTH)]


def test_report_of_months(spark, sf0001, tables):
    history, batch, *_ = tables
    rows = monthly.topic_month_refresh(spark, sf0001).collect()
    assert sum(r.sentences for r in rows) == T.merge_sentence_history(history.drop("topics"), batch).count()
    assert any(r.rewritten for r in rows)
