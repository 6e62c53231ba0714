"""Traffic models: expected volume, forecasting, imputation, daily profiles and incidents."""
