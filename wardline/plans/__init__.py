"""One function per named job. Each takes ``(spark, data_dir)``, reads the tables
it needs from ``data_dir`` and returns a DataFrame; jobs that persist a table
write it under the session's shared folder and return what they wrote."""
