"""Table-level operators: staging, cleaning, marts, audits, quality and scoring."""
