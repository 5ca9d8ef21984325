"""Output storage: partitioned, bucketed, versioned and database tables."""
