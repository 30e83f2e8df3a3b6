"""The job lineage from feeds to reports, and the stage jobs that store it."""
