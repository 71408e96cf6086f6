"""Multi-step plans: the student and lecture reports, ingestion, resume, merge, refresh and load."""
