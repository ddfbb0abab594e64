"""Pipeline orchestration: the warehouse's tables and views, its build, and the dashboard."""
