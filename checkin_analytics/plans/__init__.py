"""End-to-end plans: every query over a folder of tables, and the text-to-report jobs."""
