"""Sources and sinks: table access, message and file judging, layers, catalog."""
