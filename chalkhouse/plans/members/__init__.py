"""Member pipelines: wide table, payment history and reports."""
