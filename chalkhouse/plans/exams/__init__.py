"""Exam jobs: dimensions, the answer detail table, reports and audits."""
