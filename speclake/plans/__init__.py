"""Batch jobs that load deliveries from the drop folder into the standardized zone and report on them."""
