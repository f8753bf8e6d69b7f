"""shipshape: profile a table, report outcome rates and correlations, repair and
encode columns, and fit, score and prune classification trees, all as Spark
DataFrame jobs.

Subpackages:

- ``functions``: column expressions (missing values, rounding, bins, time text)
- ``sources``: CSV parsing, reading and writing, table access, shared folders
- ``operators``: profiles, row access, rates, correlations, cleaning, trees
- ``plans``: the jobs over passenger manifests built from the operators
- ``streaming``: the same jobs kept current over arriving records
"""

__version__ = "0.1.0"
