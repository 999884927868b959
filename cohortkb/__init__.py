"""Spark jobs for a case registry of motor neuron disease and its question-answering assistant.

Three workloads, all expressed as DataFrame / MLlib / Structured Streaming plans:

* enrichment of the case table (cleaning, category encoding, k-means, a random forest),
* building an embedded knowledge base from article files and case rows,
* answering chat questions against that knowledge base (retrieval, screening,
  generation, fallbacks, audit trail), in batch and as a stream.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

__version__ = "0.1.0"

# Python functions shipped to executors (chunking, reranking, counting) are serialised with
# their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
