"""DataFrame transformations composed by the jobs in `holdfast.plans`."""
