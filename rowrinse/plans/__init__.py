"""YAML specs, ETL jobs and the pipeline runs that chain them."""
