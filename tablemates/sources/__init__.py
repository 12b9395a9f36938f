"""Schema definitions, readers for tables and raw exports, and the job output directory."""
