"""End-to-end jobs. Each public job takes a SparkSession and the folder holding the Parquet
tables (employment_rows, label_domains, profiles, scoring_requests, employment_inserts,
anchor_profiles) and returns a DataFrame; jobs that must write tables, models or streams put
them under the session's shared checkpoint folder."""
