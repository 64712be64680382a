"""mirweave: expression-network and sequence-descriptor analytics on Spark.

The package is organised by role:

* ``sources``   - readers that turn raw tables (expression loads, metadata, FASTA lines,
                  profile files, lookup tables) into typed DataFrames.
* ``functions`` - column expressions and small numeric helpers shared by operators.
* ``operators`` - DataFrame-to-DataFrame building blocks: descriptors, correlation
                  networks, graph steps, rankers, models and metrics.
* ``plans``     - jobs that read a folder of tables and compose operators into one result.
* ``streaming`` - Structured Streaming maintenance of the current expression table.
"""

__version__ = "0.1.0"
