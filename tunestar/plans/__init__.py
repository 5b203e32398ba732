"""Jobs: pipeline steps, reports and analytics over the stored tables."""
