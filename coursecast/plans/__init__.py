"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that also write files accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs expressible in SQL have an equivalent query in `sql/<job>.sql`.
"""
