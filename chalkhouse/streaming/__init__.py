"""The Structured Streaming jobs: registrations, page views and quiz mastery."""
