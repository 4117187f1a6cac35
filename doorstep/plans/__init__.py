"""End-to-end pipelines that orchestrate the lake, warehouse and mart jobs."""
