"""Bot, latency and anomaly models, with their shared encoder and versioned model store."""
