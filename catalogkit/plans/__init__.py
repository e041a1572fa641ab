"""Multi-step batch jobs that validate, write and publish tables."""
