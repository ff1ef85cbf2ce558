"""tessera: batch analytics on Spark for text corpora, airline on-time reports and song records.

The library is a set of plain ``DataFrame -> DataFrame`` operators (``tessera.operators``),
readers and writers (``tessera.sources``), column expressions (``tessera.functions``),
end-to-end jobs that take input and output paths (``tessera.plans``) and incremental
jobs built on Structured Streaming (``tessera.streaming``).
"""

__version__ = "0.1.0"
