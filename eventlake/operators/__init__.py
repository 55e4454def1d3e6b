"""DataFrame-to-DataFrame steps of the event lake. None collects rows to the driver."""
