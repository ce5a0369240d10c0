"""gridstage: load power-grid terminal metadata and disturbance-event logs into a
keyed, constraint-checked warehouse with Spark, audit it, analyse it and generate
repeatable synthetic data for it.

Subpackages:
  functions  column expressions: text cleaning, clock and date parsing, hashed draws
  operators  table operators: dense keys, lookups, audits, prefix scans, writes
  sources    staged inputs: warehouse folders and delimited-file scanners
  plans      whole jobs: normalising loads, synthetic seeds, reports and analytics
  streaming  Structured Streaming versions of the file loads and counts
  session    the adaptive-execution settings the jobs are written for
"""

from gridstage.model import TABLES, WAREHOUSE_SCHEMAS

__all__ = ["TABLES", "WAREHOUSE_SCHEMAS"]
