"""Spark-native reporting for an HR, payroll and purchasing back office.

The package turns the raw tables of a public-sector HR, payroll and purchasing
system into reporting views, data-quality exception lists, a benefits-enrolment
feed and operational roll-ups.  Everything is expressed with the DataFrame API
so that Catalyst can prune, push down and plan the work for a cluster.

Layout:

* ``sources``   - fixed table schemas, conformed loading, stores and sinks.
* ``functions`` - column expressions (text cleaning, dates, business rules).
* ``operators`` - reusable DataFrame operators (list roll-ups, latest record,
  identity clustering, ...).
* ``plans``     - the data products themselves, one function per report.
* ``streaming`` - incremental and streaming maintenance of the check totals.
"""

__version__ = "0.1.0"
