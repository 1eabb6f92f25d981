"""Staged load with a quality gate: stage, load the hashed fact, load the dimensions, then gate.

Tables are appended by default (``replace=True`` empties each first).  The gate runs after the loads and
raises ``QualityCheckFailed`` naming the first failing check and table; nothing is written after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.quality import raise_on_failure
from starmart.operators.tables import ensure_namespace, load_table
from starmart.plans import checks, star
from starmart.session import materialize
from starmart.sources.staging import stage_table


def run(spark: SparkSession, events: DataFrame, catalog: DataFrame, database: str, location: str,
        replace: bool = False) -> DataFrame:
    ensure_namespace(spark, database, location)
    staged_events = stage_table(spark, events, f"{database}.staging_events", "by_position")
    staged_songs = stage_table(spark, catalog, f"{database}.staging_songs", "songs")
    fact_table = f"{database}.songplays"
    fact = star.fact_gated(staged_events, staged_songs)
    # The time rows are made from this load's plays, not from earlier ones: a table that has these must not be read for them.
    alone = replace or not spark.catalog.tableExists(fact_table) or spark.table(fact_table).isEmpty()
    if not alone:
        fact = materialize(fact, "gated-fact")
    load_table(spark, fact, fact_table, fact.schema, replace=replace)
    stored_fact = spark.table(fact_table)
    if alone:
        fact = stored_fact
    tables = checks.gated_dimensions(staged_events, staged_songs, fact)
    for name in ("users", "songs", "artists", "time"):
        load_table(spark, tables[name], f"{database}.{name}", tables[name].schema, replace=replace)
    stored = {name: spark.table(f"{database}.{name}") for name in checks.GATE_TABLES}
    raise_on_failure(checks.gate_report(stored), "check_order")
    return stored_fact
