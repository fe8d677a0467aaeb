"""tillstar: a Spark-native retail warehouse.

Turns raw retail transaction files into a star schema (five dimensions and
one sales fact), with file gates, an audit log, cleansing, deduplication,
rule-based quarantine, imputation, data-quality metrics and business
reports, all expressed as DataFrame transformations that Catalyst plans.

Packages:

* ``functions``  - column expressions (parsing, cleansing, business rules)
* ``operators``  - ``DataFrame -> DataFrame`` steps (cleanse, deduplicate,
  validate, number keys, build dimensions and facts, reports)
* ``sources``    - landing-file listing and CSV scans, table and JDBC I/O,
  quarantine and metric sinks
* ``plans``      - end-to-end jobs (Bronze ingestion, Silver build) and
  ready-made plans over a folder of retail tables
* ``streaming``  - file-stream ingestion with a checkpoint
"""

__version__ = "0.1.0"
