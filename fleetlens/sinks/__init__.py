"""Outputs: keyed result tables, the console, and the Kafka publisher."""
