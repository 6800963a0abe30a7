"""storelens: app-marketplace analytics as Spark DataFrame jobs.

The package turns landed store listings, per-country measures and crawl
discovery signals into clean tables and market reports.

Layout:

* ``sources``    table schemas, readers, catalog conformance and stored outputs
* ``functions``  Column-level building blocks (flags, bands, keys, matchers)
* ``operators``  DataFrame -> DataFrame operators, usable with ``DataFrame.transform``
* ``plans``      named jobs that read the input tables of a data folder and
                 return one result DataFrame each
* ``streaming``  Structured Streaming versions of the collection merges
"""

__version__ = "0.1.0"
