"""tallyrank: text counting and link-graph ranking as Spark DataFrame jobs.

Subpackages:

* ``functions``: column expressions (tokenizers, record parsing, page ids).
* ``sources``: readers of the raw tables and writers of reports and tables.
* ``operators``: DataFrame-to-DataFrame operators (counting, links, graph,
  PageRank, traversal, snapshots, sketches).
* ``plans``: whole jobs over a folder of tables, one function per job.
* ``streaming``: Structured Streaming and incremental-merge jobs.
"""

__version__ = "0.1.0"
