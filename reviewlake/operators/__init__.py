"""DataFrame-to-DataFrame building blocks.  None of them reads or writes storage
and none collects rows to the driver."""
