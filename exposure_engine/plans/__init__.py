"""End-to-end jobs.

Every job is a function ``job(spark, base_dir, **params) -> DataFrame`` that
reads the cycle's tables from ``base_dir`` and returns its result lazily;
nothing is collected to the driver. Where a job's result can be stated in
SQL, a ``<job>.sql`` file beside its module holds an independent statement of
it over the same tables, used by the tests as a cross-check.
"""
