"""habitlake: reporting tables for a habit-tracking chat bot, built on Spark DataFrames and Structured Streaming."""
