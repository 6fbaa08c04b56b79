"""Data quality audits for raw inputs, cleaning outcomes and pipeline runs."""
