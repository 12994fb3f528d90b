"""PySpark ingestion, data marts, reports and research jobs for daily share prices."""
