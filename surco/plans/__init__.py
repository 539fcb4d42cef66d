"""The survey's table jobs, the warehouse runner, reports and data-quality checks."""
