"""tidewire: text analytics over social posts and news articles on Apache Spark.

The package is organised by role:

* ``tidewire.functions``  - Column -> Column expressions (cleaning, tokenising, formatting).
* ``tidewire.operators``  - DataFrame -> DataFrame building blocks (selection, counting,
  news archive handling, document features, topic models).
* ``tidewire.sources``    - readers and writers for the landed tables, message topics,
  JSON/CSV/text files and archives.
* ``tidewire.streaming``  - Structured Streaming jobs (windowed counts, running totals,
  de-duplication, publishing).
* ``tidewire.plans``      - end-to-end jobs that take ``(spark, data_dir)``, read the landed
  tables and return a DataFrame; reference SQL for checking them sits beside each job.
"""

__version__ = "0.1.0"
