"""Job entry points. Each job reads its tables from `data_dir`, combines operators and returns a DataFrame.

Jobs that write output accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory contains plain SQL reference implementations of most jobs, used by the tests to verify results.
"""
