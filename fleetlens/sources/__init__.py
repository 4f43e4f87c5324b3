"""Inputs: the vehicle topic (live Kafka, a file stream of topic records, or an archive)
and device log exports in CSV form."""
