"""Jobs over whole tables.

Every public function here takes a ``SparkSession`` and the folder holding
the input tables, plus keyword parameters with the defaults a weekly run
uses, and returns a DataFrame.  Jobs that write tables take a ``lake_root``;
when it is omitted they write under a fresh folder inside the session's
shared checkpoint folder.
"""
