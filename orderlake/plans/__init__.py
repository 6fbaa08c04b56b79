"""End-to-end jobs that read raw inputs or lake tables and write output tables."""
