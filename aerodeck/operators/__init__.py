"""DataFrame -> DataFrame building blocks. They do no I/O, so batch jobs and
streaming micro-batches share one implementation."""
