"""End-to-end plans: the build context over a source folder, refreshes and named jobs."""
