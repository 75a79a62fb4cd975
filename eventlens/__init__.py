"""eventlens: analytics over nested web and app event exports, built on Spark DataFrames.

The library reads the daily event export (one row per collected event, with a
repeated key/value parameter bag), derives typed events, rolls them up into
sessions and produces the site's reports and dashboard datasets. Every
transform is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so Catalyst sees one declarative plan and can prune columns, push
filters into the Parquet scan and run the work with whole-stage codegen.
"""

__all__ = ["config", "schema", "session", "jobs"]
