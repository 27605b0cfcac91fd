SELECT * FROM step_rates
