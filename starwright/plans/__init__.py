"""The rental warehouse: layouts, load runs, reports, audits and jobs."""
