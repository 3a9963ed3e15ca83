"""Persist the nine archive tables and scan them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import backfill, catalog, directory, events
from sluice.plans.archive import archive, computed_envelopes, document_facts, load_inputs
from sluice.plans.common import archived_fields, archived_instances, archived_tasks
from sluice.session import materialize, release, shared_checkpoint_dir
from sluice.sources.tables import ARCHIVE_SCHEMAS, scan_table, write_table


def archive_tables(spark: SparkSession, folder: str, as_of: str) -> dict[str, DataFrame]:
    """Every archive table as the library's jobs build it from the landed tables at ``as_of``."""
    inputs = computed_envelopes(load_inputs(spark, folder))  # the registry and the log come from the topic
    facts = materialize(document_facts(inputs.details))  # four tables come from the documents
    documents = facts.filter("usable")
    tables = {
        "approval_instance": archived_instances(spark, folder, documents),
        "approval_task": archived_tasks(spark, folder, documents),
        "form_field": archived_fields(spark, folder, documents),
        "process_template": catalog.reconciled_catalog(spark, folder, as_of),
        "corp_config": events.register_tenants(spark, folder, envelopes=inputs.envelopes),
        "user_snapshot": directory.history(spark, folder, True),
        "department_tree": directory.department_tree(spark, folder),
        "event_log": archive(inputs, facts).log,
        "backfill_cursor": backfill.merge_backfill_ledger(spark, folder, as_of),
    }
    release(inputs.envelopes)  # the registry and the outcomes of deliveries are stored by now
    return tables


def write_archive_tables(spark: SparkSession, folder: str, as_of: str, target: str | None = None) -> DataFrame:
    """Write the nine tables to ``target``, replacing earlier copies, and count what scans back.

    Without a target they go to a new folder in the shared checkpoint folder.
    """
    target = target or f"{shared_checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    for name, df in archive_tables(spark, folder, as_of).items():
        write_table(df, target, name)
    counts = [scan_table(spark, target, name).agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in ARCHIVE_SCHEMAS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
