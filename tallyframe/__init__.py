"""tallyframe: Spark jobs over event tables such as parking tickets and shot logs.

Column expressions live in ``functions``, DataFrame operators in
``operators``, readers and layouts in ``sources``, composed jobs in ``plans``
and streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
