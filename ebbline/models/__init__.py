"""Product clustering and churn classifiers: fitting, tuning, scoring and evaluation."""
