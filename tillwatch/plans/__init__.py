"""Multi-step batch jobs that refresh tables, views and exports."""
