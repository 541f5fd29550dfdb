"""vigil: data-quality flags, cleaning and business reports as lazy Spark DataFrame jobs.

Layers:

* ``vigil.sources``   - readers and writers for raw and stage tables
* ``vigil.functions`` - column expressions (text tests, rule chains, clock math)
* ``vigil.operators`` - generic DataFrame operators (flags, joins, aggregates, rankings)
* ``vigil.plans``     - domain jobs for aviation, retail, communities and census data
* ``vigil.streaming`` - file-stream jobs that resume from their checkpoints
"""

__version__ = "0.2.0"
