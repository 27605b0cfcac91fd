SELECT early_solves.* FROM early_solves JOIN step_rates USING (step_id) WHERE is_hard
