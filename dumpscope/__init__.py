"""Spark jobs that profile wiki page dumps and infobox extracts.

The package reads XML page dumps delivered as ordered text chunks and
line-oriented infobox extracts, frames and parses them in parallel into
typed DataFrames, sets unusable records aside, and reports on categories,
cross-language links, revision days, page recency and infobox templates.

Layout:

* ``sources``   -- reading the delivered tables, deduplicating deliveries,
  framing XML page records out of chunked dump text.
* ``functions`` -- column expressions and the small per-record XML helper.
* ``operators`` -- DataFrame-to-DataFrame operators (page table, counts,
  indexes, recency, infobox rules, approximate summaries, checks).
* ``sinks``     -- text reports and stored tables (upserts, quarantine).
* ``plans``     -- end-to-end jobs that chain sources, operators and sinks.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
