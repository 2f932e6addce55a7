"""tillsight: customer and marketing analytics as Spark DataFrame jobs.

The package cleans landed purchase and customer files, derives customer
features, computes dashboard KPIs, segments customers, recommends categories
and merchants, turns business rules into budgeted multi-channel campaigns and
processes event and alert streams.  Every job is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the work
is spread over the cluster.

Sub-packages:

* ``functions``  - column expressions (text normalisation, dates, money).
* ``sources``    - readers and writers (tables, CSV, JSON, workbooks, JDBC).
* ``operators``  - the analytics operators themselves.
* ``plans``      - ready-made jobs of ``(spark, data_dir)`` that read the
  landed tables of a folder and run one report or pipeline.
* ``streaming``  - Structured Streaming forms of the event and alert jobs.
"""

__version__ = "0.1.0"
