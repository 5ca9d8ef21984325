"""Course sales pipelines: sale detail table, reports and payment model."""
