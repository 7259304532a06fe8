"""Store maintenance jobs: compaction, copying, archiving and dashboard sync."""
