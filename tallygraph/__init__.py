"""Word counting, frequency ranking and common-friend graph jobs on Apache Spark."""
