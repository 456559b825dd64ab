"""Jobs and queries: silver cleaning, the gold star schema, reports, audits and loads."""
