"""martkit: lakehouse ETL and sales analytics as Spark DataFrame jobs.

Raw extracts land as files; ``sources`` reads them, ``operators`` cleans,
merges and checks them, ``plans`` builds the trusted zone, the curated sales
star schema and the reports over it, ``sinks`` writes tables, and
``streaming`` keeps trusted tables and run outcomes current as files arrive.
"""

__version__ = "0.1.0"
