"""docketflow: turn captured court-record web pages into a clean, current table of cases.

The library is a set of Spark DataFrame jobs.  Captured search-result pages
(``listing_pages``) and captured case pages (``case_pages``) are parsed inside
the scan stage, reduced to compact records, and assembled into one typed row
per case.  Pages that cannot be turned into a record are set aside with a
reason.  The case store can be extended in batch or with Structured Streaming,
and open cases can be refreshed from newer captures.

Subpackages:

* ``functions`` - Column -> Column helpers (visible text of HTML, dates, blanks).
* ``sources``   - readers and writers (page tables, the CSV case store).
* ``operators`` - DataFrame -> DataFrame steps (extraction, records, ranges, store).
* ``plans``     - end-to-end jobs built from the operators.
* ``streaming`` - Structured Streaming versions of the ingest and refresh jobs.
"""

__all__ = ["schema"]
