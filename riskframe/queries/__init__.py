"""Built-in jobs that run on a folder of input tables.

Each job takes a Spark session and the input folder, and returns its result as a DataFrame.
Scores are computed as of ``rules.DEFAULT_AS_OF``. Batch jobs that write data also take an
``output`` folder, which defaults to scratch space.
"""
