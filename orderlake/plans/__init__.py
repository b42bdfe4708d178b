"""Layer builds, reports, checks, analyses and whole-pipeline jobs."""
