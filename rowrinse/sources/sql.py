"""DuckDB reference SQL for the manifest query. Parsing is tested against a reference parser."""

DELIVERY_MANIFEST = """
    SELECT rel_path, tenant_id, strlen(body) AS n_bytes,
        first_value(rel_path) OVER (PARTITION BY tenant_id, body ORDER BY landed_at, rel_path)
            AS first_path,
        first_path <> rel_path AS is_repeat
    FROM landing_files
"""
