"""Named jobs per domain. Each module exposes pure ``DataFrame`` functions and a
``*_job(spark, base_dir)`` runner that reads the domain tables from a folder."""
