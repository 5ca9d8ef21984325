"""Learning analytics: mastery, exam results, video watch time and the answer correctness model."""
