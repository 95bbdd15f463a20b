"""busyard: Spark jobs for bus-agency operations data.

The package turns vehicle-location and passenger-counter records into
stop-level ridership and distance extracts, cleans fuel-pump ticket exports,
and reconciles clock punches with work-order labor into costed payroll time
blocks.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans and distributes the work.

Layout:

- ``functions``  -- Column expressions (units, calendars, text, time zones).
- ``sources``    -- Table loading with declared schemas, CSV, XML, JSON, JDBC.
- ``operators``  -- Table operators grouped by subject.
- ``plans``      -- End-to-end pipelines (stop extract, fuel tickets, payroll).
- ``streaming``  -- Structured Streaming jobs built on the same operators.
- ``jobs``       -- One function per named job, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
