"""bodega: regional sales KPIs, seeded test tables, planted defects and
data-quality audits for beverage-distribution data, written as plain
PySpark DataFrame jobs.

Layout:

* ``sources``   - declared table schemas, loading, conforming and publishing.
* ``functions`` - column-expression helpers: keyed random draws, rounding,
  bounded lookups.
* ``operators`` - reusable DataFrame operators (lookups, regional rollups,
  synthesis, defect injection, quality checks, metrics, promotions).
* ``plans``     - whole jobs built from the operators: table generation, the
  regional KPI tables, audits, quarantine and deduplication.
* ``streaming`` - Structured Streaming versions of ingestion, regional
  totals, first-seen outlets and quarantine.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
