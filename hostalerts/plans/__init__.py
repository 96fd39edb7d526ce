"""End-to-end jobs.  ``alerts`` holds the DataFrame-level pipelines;
``jobs`` binds them to a data folder, one function per job."""
