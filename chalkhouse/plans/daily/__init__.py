"""The daily pipeline for the member, exam and sales domains."""
