"""DataFrame -> DataFrame building blocks, usable in batch and (where stateless) streaming."""
