"""siftwork: analytics jobs over a company's operational tables, written for Spark."""
