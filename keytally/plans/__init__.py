"""End-to-end jobs built from the operators, with the table-driven entry
points ``job(spark, data_dir)`` that read the standard tables of a folder."""
