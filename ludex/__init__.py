"""ludex: board-game ratings analytics and recommendation as Spark jobs.

Every public function maps DataFrames to DataFrames, so one call serves one
user or every user at once.  Sub-packages:

- ``sources``    table loading, CSV files, catalog tables and saved models
- ``functions``  column expressions and small per-row helpers
- ``operators``  the data work: extraction, cleaning, neighbours, factors, ...
- ``plans``      jobs that read a folder of tables and run one operator chain
- ``streaming``  Structured Streaming forms of the ingest and intake jobs
"""

__version__ = "0.1.0"
