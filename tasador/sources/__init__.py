"""Sources and sinks: stored input tables, landing CSV lines and files, and
the layered warehouse the jobs write."""
