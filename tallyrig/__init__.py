"""tallyrig: word, point-sum, sales and property jobs written for Spark.

``tallyrig.plans`` holds the named queries and the standalone jobs, ``tallyrig.streaming``
their incremental versions, ``tallyrig.operators`` the DataFrame operators they are made of,
``tallyrig.functions`` the column expressions and ``tallyrig.sources`` the readers and sinks.
"""

__version__ = "0.1.0"
