"""Table-level jobs: silver cleaning, gold summaries, analytics, audits and the ETL run."""
