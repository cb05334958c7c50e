"""Ready-made batch jobs, each a function of (spark, folder of the logs)."""
