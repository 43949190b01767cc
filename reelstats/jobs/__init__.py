"""Batch jobs that read deliveries and publish reports or tables."""
