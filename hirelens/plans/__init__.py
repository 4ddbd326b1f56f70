"""Jobs that connect operators to stored tables and output folders.

Every job takes the SparkSession and input folder as its first arguments and returns a DataFrame. Jobs that write
output also take a destination. If an optional destination is omitted, the job does a dry run in a scratch folder.
"""
