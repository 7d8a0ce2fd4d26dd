"""Film catalog and ratings analytics on Apache Spark.

The package is layered. Each layer depends only on those listed before it and on the joins in ``operators.core``:

* ``functions``: column expressions that parse titles, lists, CSV fields and JSON payloads.
* ``sources``: schema definitions and table readers and writers.
* ``operators``: DataFrame transformations and fitted models.
* ``plans``: batch jobs that run operators over a directory of tables.
* ``streaming``: jobs that keep tables up to date as files arrive.
"""

__version__ = "0.1.0"
