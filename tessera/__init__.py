"""tessera: mergeable statistics, linear regression and multi-label text
classification as Spark DataFrame jobs.

Subpackages:

- ``sources``: table, CSV and moment-state readers and writers, work folders.
- ``functions``: column expressions (number parsing, dot products, signs).
- ``operators``: DataFrame-to-DataFrame operators (moments, regression,
  text features, classification, AUC) and the ``pyspark.ml`` regression stage.
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: Structured Streaming versions of the moment and scoring jobs.
"""

__version__ = "0.1.0"
