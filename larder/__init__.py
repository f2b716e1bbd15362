"""Load, clean and cluster food product data on Apache Spark.

Subpackages, in dependency order:

``functions``  column expressions
``operators``  domain-agnostic DataFrame transformations
``sources``    delimited files, keyed tables and the workspace that stores them
``learning``   feature scaling, k-means and related algorithms, and evaluation metrics
``plans``      batch jobs: load, mart, catalogue, cluster, publish
``streaming``  streaming jobs that process incoming data
``queries``    predefined queries over a directory of product tables
"""

__version__ = "0.1.0"
