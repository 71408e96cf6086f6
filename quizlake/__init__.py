"""quizlake: learning analytics on Spark.

Turns per-student quiz logs and catalogs of questions and lectures into typed,
checked tables, and computes from them question difficulty, each student's
accuracy against the population, wrong-answer reviews and lecture diagnostics
based on shared topic tags.  Every report is a lazy DataFrame over all students
or lectures at once; nothing is collected to the driver.
"""

from quizlake.sources.tables import Dataset, read_dataset

__all__ = ["Dataset", "read_dataset"]
