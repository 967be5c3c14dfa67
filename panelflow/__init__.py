"""panelflow: indicator-panel ETL on Spark.

Values recorded per indicator, entity and year are fetched page by page from
a JSON API, landed as a bronze layer, flattened into silver, loaded into a
star schema (entity dimension and fact table) with stable surrogate keys,
pivoted into a yearly report and published as an upserted table and as
compressed CSV and JSON files.

Every step is a DataFrame transformation planned by Catalyst; the modules are

* ``sources``   - table schemas, API pages, layers, report files, JDBC
* ``functions`` - column expressions (year parsing, code padding, ordering)
* ``operators`` - analytic operators over landed records and star tables
* ``plans``     - the daily jobs: extract, transform, load, report
* ``streaming`` - continuous versions of landing, silver, load and report
* ``jobs``      - one entry point per job, taking ``(spark, folder)``
"""

__version__ = "0.1.0"
