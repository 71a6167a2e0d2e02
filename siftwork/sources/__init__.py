"""Reading the raw tables with their declared schemas, and where written tables live."""
