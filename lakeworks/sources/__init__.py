"""Sources and sinks: headered CSV tables, layered storage, landed CSV lines, text objects, generators."""
