"""Pure DataFrame transforms for the silver and gold tables, shared by batch jobs, streaming jobs and reports."""
