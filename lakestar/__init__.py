"""Bronze, silver and gold tables for taxi trips, and the analytics on top of them, in plain PySpark."""
