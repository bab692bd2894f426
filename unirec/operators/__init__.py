"""DataFrame -> DataFrame jobs: snapshots, staging, cleaning, linkage, consolidation, reports."""
