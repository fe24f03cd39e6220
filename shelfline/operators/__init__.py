"""DataFrame-to-DataFrame transforms. None does I/O, so batch and streaming share them."""
