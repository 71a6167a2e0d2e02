"""The jobs, one module per business domain; each job is job(spark, tables_folder, ...)."""
