"""Sources and sinks: landing files, Bronze snapshots, Silver and Gold tables."""
