"""Pipelines that span multiple layers or feeds, composed from jobs in the other packages."""
