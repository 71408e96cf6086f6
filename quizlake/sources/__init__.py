"""Reading and writing: stored tables, delivered log files and archives, the combined CSV log, storage."""
