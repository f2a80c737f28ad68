"""adpulse: daily ad recommendations (TOP_CTR and TOP_PRODUCT) as Spark DataFrame plans.

Subpackages: ``functions`` (column helpers), ``operators`` (DataFrame
operators), ``sources`` (readers, writers and stored tables), ``plans``
(the daily job and reports over a data folder) and ``streaming``.
"""

__version__ = "0.1.0"
