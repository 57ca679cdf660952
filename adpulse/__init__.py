"""adpulse: B2B marketing analytics as Spark DataFrame jobs.

The package turns raw ad-platform performance, funnel conversions, CRM status
changes and monthly budgets into cleaned tables, campaign marts (CAC, ROAS,
last-touch and multi-touch attribution), budget pacing alerts, cohort
retention and lifetime value, marketing-mix features and linear models.

Layout:
    functions  column expressions shared by every job (rounding, labels, dates, draws)
    sources    declared schemas, the table store, landing (ingest) jobs, seeded generators
    operators  DataFrame -> DataFrame transformations, one module per subject
    plans      multi-step jobs: mart refresh, checks, restatement merges, incremental refresh
    streaming  Structured Streaming versions of the funnel, status and pacing tables
    jobs       one function per named query, taking (spark, source_dir)
"""

__version__ = "0.1.0"
