"""Data quality checks: quarantines, quality gates, reconciliation, audits and profiling."""
