"""Long-running stream jobs over the vehicle topic, writing keyed tables batch by batch."""
