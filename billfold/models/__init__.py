"""Statistical and machine learning models of spend: baselines, trends, forecasts, attribution and outliers."""
