"""Table maintenance jobs: upserts, compaction, repairs and summary refreshes."""
