"""firmgraph: build and enrich a company table with Spark.

Stored state (companies, domains, analyses, addresses, ...) and raw inputs
(uploaded CSV files, registry result pages, search responses, fetched site
pages, model replies) are DataFrames. Every phase is a Spark job: extraction
with built-in column functions, keyed joins, windows and merges that return
the next version of a table.

Subpackages:

- ``functions``: column expressions (domains, HTML text, e-mail, widgets, scoring)
- ``sources``: CSV uploads, search payloads, page archive, typed table I/O
- ``operators``: table-level operators (registry parsing, sites, discovery,
  classification, pending lists, merges, integrity checks, clusters)
- ``plans``: end-to-end phases and the resumable enrichment run
- ``streaming``: the same phases fed by Structured Streaming sources
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
