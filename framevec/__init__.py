"""Turn large video collections into tables of embeddings with Apache Spark."""

__version__ = "0.1.0"
