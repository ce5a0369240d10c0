"""Table operators shared by the jobs: dense keys, bounded lookups, prefix scans,
constraint audits and warehouse writes."""
