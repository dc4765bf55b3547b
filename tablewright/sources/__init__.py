"""Sources and sinks: stored tables, raw CSV lines, CSV exports and the
versioned workspace the load publishes into."""
