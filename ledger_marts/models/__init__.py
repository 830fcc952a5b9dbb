"""Models trained on journal postings using Spark aggregations and MLlib."""
