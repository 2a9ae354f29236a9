"""End-to-end jobs over the census tables, the intake landing table and the documents table.

Each public function takes ``(spark, data_dir)``: the folder holding the input tables as Parquet.
"""
