"""recweave: recommendation analytics as Spark DataFrame jobs.

Sub-packages:

- ``sources``   readers with declared schemas, loaders, sinks and snapshots
- ``functions`` column expressions shared by the jobs (repeatable uniform
                numbers, UUID checks, vector maths)
- ``operators`` DataFrame -> DataFrame building blocks (preparation,
                sessions, graphs, similarity, ranking, features, metrics)
- ``models``    embedding models trained data-parallel on Spark
- ``streaming`` Structured Streaming versions of the recurring jobs
- ``plans``     whole jobs: read the tables of a folder, compose operators
"""

__version__ = "0.1.0"
