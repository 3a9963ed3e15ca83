"""sluice: a Spark-native archive of multi-tenant approval workflows.

Landed API responses and change-topic records go in; keyed archive tables
(instances, tasks, form fields, templates, tenants, user history, department
tree, event log and backfill ledger) come out.  Every operator is a
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions, so
the same code serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
