"""payspark: salary prediction over employment records, built on Spark DataFrames and MLlib.

The package reads raw employment rows (CSV text), types and validates them, encodes their
categorical features, trains random-forest models of the hourly rate, and scores programmer
profiles in batch, as JSON request envelopes, or as a Structured Streaming job.

Modules:
    schema      column names, feature specification and table schemas
    errors      exceptions raised before or instead of a Spark job
    session     helpers that read shared locations from the Spark session
    functions/  Column expressions (lenient casts, validation messages, salary)
    sources/    readers and writers: CSV, tables, JSON envelopes, models, stores
    operators/  DataFrame -> DataFrame transformations
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
