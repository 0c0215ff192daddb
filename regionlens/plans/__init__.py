"""Jobs that write tables, multi-report tabs, and ready-made runs over a data folder."""
