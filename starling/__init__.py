"""starling: review and ratings analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   readers and writers (text, JSON reviews, CSV exports, Parquet tables)
* ``functions`` column expressions (tokenizers, validation rules, split hash)
* ``operators`` DataFrame -> DataFrame building blocks (counts, search, ratings, evaluation, ALS)
* ``plans``     whole jobs that read inputs, compose operators and write outputs
* ``streaming`` Structured Streaming jobs over arriving export files
"""

__version__ = "0.1.0"
