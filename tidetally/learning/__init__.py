"""Models trained on historical stream data, using Spark ML or plain aggregations."""
