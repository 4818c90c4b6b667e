"""Sources and sinks: captured service responses, landing files, staging."""
