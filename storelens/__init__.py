"""storelens: Spark-native analytics for e-commerce clickstreams, product reviews and text streams.

Every job is a composition of DataFrame / SQL operators (Catalyst plans), with Structured
Streaming for arriving data.  Sub-packages:

* ``functions``  column expressions: log-line fields, timestamps, tokenizers, stop words
* ``sources``    readers for raw logs, count files, document collections, text objects
* ``sinks``      writers for tab-separated files, reports and keyed tables
* ``operators``  reusable table operators: top-k, counting, pair generation, graphs, sketches
* ``plans``      the analytics pipelines, DataFrame in, DataFrame out
* ``streaming``  incremental versions of the pipelines on file streams
* ``jobs``       runnable entry points that load tables from a folder and run one pipeline
"""

__version__ = "0.1.0"
