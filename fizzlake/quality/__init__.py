"""Data quality rules, quality gates, quarantine and reconciliation reports."""
