"""Table operators: cleaning, audits, statistics, product profiles and customer features."""
