"""unirec: consolidate business records from several sources into one company table on Spark.

Layers follow the usual raw -> bronze -> silver -> gold layout:

* ``sources``   reading extracts, the versioned table warehouse, JDBC export;
* ``functions`` column expressions that standardise names, addresses and ids;
* ``operators`` DataFrame -> DataFrame jobs: snapshots, cleaning, linkage,
  consolidation, publication and reports;
* ``plans``     end-to-end refreshes and the named jobs that read a source folder;
* ``streaming`` Structured Streaming versions of the snapshot and volume jobs.
"""

__version__ = "0.2.0"
