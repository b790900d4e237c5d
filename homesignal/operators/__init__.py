"""DataFrame-to-DataFrame building blocks; each composes with ``DataFrame.transform``."""
