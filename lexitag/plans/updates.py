"""Whole updates from raw messages: the enriched backfill, and the nightly run that ends with a tagged table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lexitag.operators.topics import checked_active_topics
from lexitag.plans import enrichment, ingestion, tagging
from lexitag.plans.training import fit_intent_model
from lexitag.session import new_run_dir
from lexitag.sources.sinks import write_overwrite
from lexitag.sources.tables import ENRICHED_SCHEMA, TAGGED_SCHEMA, read_table, table_path


def _saved_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> tuple[PipelineModel, str]:
    """The intent model saved at ``model_path``, or one that is trained and saved now, with its path."""
    if not model_path:
        model_path = new_run_dir(spark, "intent_model")
        fit_intent_model(spark, tables_dir, model_path=model_path)
    return PipelineModel.load(model_path), model_path


def backfill_enriched(spark: SparkSession, tables_dir: str, start=ingestion.BACKFILL_START, end=ingestion.BACKFILL_END,
                      n: int = ingestion.BACKFILL_RANGES, target: str | None = None, model_path: str | None = None,
                      parsed: DataFrame | None = None, max_ranges: int | None = None) -> DataFrame:
    """Backfill a period into one table of enriched sentences, range by range, and return it.

    All ranges use the intent model at ``model_path``, whose path goes into the progress record: a stopped backfill
    resumes under the same model and starts afresh under another. ``parsed`` is parser output of the sentences, if there is any.
    """
    target = target or new_run_dir(spark, "enriched_backfill")
    model, version = _saved_model(spark, tables_dir, model_path)
    encoder = enrichment.sentence_encoder(spark, tables_dir)
    ingestion.run_backfill(spark, tables_dir, target, start, end, n, max_ranges=max_ranges, version=version,
                           prepare=lambda sentences: enrichment.enrich(sentences, parsed, model, encoder))
    return spark.read.schema(ENRICHED_SCHEMA).parquet(target)


def daily_topic_update(spark: SparkSession, tables_dir: str, day=ingestion.EXAMPLE_DAY, history_path: str | None = None,
                       target: str | None = None, table_name: str | None = None, model_path: str | None = None,
                       parsed: DataFrame | None = None) -> DataFrame:
    """Ingest a day, enrich its sentences, merge them into the history and tag everything with the active topics.

    Each step is written before the next reads it: the day's sentences, their enriched rows, then the tagged table at
    ``target``, to which catalog table ``table_name`` is pointed at the end. ``history_path`` is the tagged table of the last
    run. Invalid active topics stop the run before anything is written. Running a day again gives the same rows.
    """
    catalog, vectors = (read_table(spark, tables_dir, name) for name in ("topic_rulesets", "query_embeddings"))
    checked_active_topics(catalog, vectors)
    model, _ = _saved_model(spark, tables_dir, model_path)
    sentences = ingestion.daily_ingest(spark, tables_dir, day).distinct()
    enriched = new_run_dir(spark, "enriched_day")
    write_overwrite(enrichment.enrich(sentences, parsed, model, enrichment.sentence_encoder(spark, tables_dir)), enriched)
    target = target or new_run_dir(spark, "tagged")
    tagging.run_refresh(spark, history_path or table_path(tables_dir, "sentence_history"),
                        spark.read.schema(ENRICHED_SCHEMA).parquet(enriched), catalog, vectors, target, table_name)
    return spark.read.schema(TAGGED_SCHEMA).parquet(target)
